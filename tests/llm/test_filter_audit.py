from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tablediff.llm.filter_audit import effects_by_order, filter_interactions, text_profiles


def fails(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return "".join(letter for letter, failed in checks.items() if failed)


def brute_force(rows, lang, labels):
    """Runs every order of the filters over the documents, one document after the other."""
    docs = []
    for i, text in rows:
        copy = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t in rows)
        marks = [m for m in labels if m[0] == i and i is not None]
        docs.append((lang.get(i) or "", fails(text or "") + "E" * copy, any(m[1] == 1 for m in marks), any(m[2] == 1 for m in marks)))
    want, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                failing = [d for d in docs if d[0] == part and letter in d[1]]
                shapley[part, letter] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == letter for d in docs if d[0] == part),
                    sum(d[2] for d in gone), sum(d[3] for d in gone),
                ]
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_all_orders_equal_brute_force(spark, make_docs, words, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(150):
        text = " ".join(words(rng.choice([3, 99, 100, 140])))
        text = rng.choice([text, text.upper(), text + " 5%", " ".join(text.split()[:20] * 7), "copy " * 5, "é\n" + text])
        rows.append((i, text))
    rows += [(200, None), (201, ""), (201, ""), (None, "copy " * 5), (None, "alone"), (202, " ".join(words(50_000))), (7, "other text, same id")]
    lang = {i: rng.choice(["de", "en", None, ""]) for i in range(210)}
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 210, 2)] + [(4, 1, 1), (None, 1, 1)]
    make_docs(rows, lang=lang).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows, lang, marks)


def test_counts_of_odd_texts(make_docs):
    rows = [(1, "a\x0bA a\x1fb\xa0c |"), (2, "\U0001f600 É\x00"), (3, None), (4, " \n")]
    got = text_profiles(make_docs(rows), "k").drop("digest").collect()
    assert [tuple(r)[2:] for r in got] == [(4, 4, 1, 1, 11), (2, 2, 0, 0, 4), (0, 0, 0, 0, 0), (0, 0, 0, 0, 2)]


def test_no_documents(spark, make_docs):
    empty = spark.createDataFrame([], "part string, failed string, documents bigint, good bigint")
    assert effects_by_order(empty, "AB", {"good_lost": "good"}).collect() == []
    assert text_profiles(make_docs([]), "lang").collect() == []
