from __future__ import annotations

import hashlib
import random

from tablediff.llm.common import SPACES
from tablediff.llm.substrings import _digest, repeated_spans, with_spans, without_repeats


def brute(rows, k=13):
    texts = {i: (t or "").encode().split() for i, t in rows if i is not None}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - k + 1):
            first.setdefault(tuple(texts[i][p : p + k]), i)
    out = {}
    for i, w in texts.items():
        gone = {q for p in range(len(w) - k + 1) if first[tuple(w[p : p + k])] < i for q in range(p, p + k)}
        kept = b" ".join(x for q, x in enumerate(w) if q not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def digests(docs, k=13):
    rows = with_spans(docs, k).select("doc_id", _digest("text", "_spans").alias("d")).select("doc_id", "d.*")
    return {r.doc_id: tuple(r)[1:] for r in rows.collect() if r.doc_id is not None}


def corpus(words, seed):
    rng = random.Random(seed)
    passages = [words(n) for n in (12, 13, 14, 40, 200)] + [["so"] * 30, words(3) * 20]
    rows = [(0, None), (1, ""), (2, "é x"), (None, " ".join(passages[4]))]
    for i in range(3, 160):
        parts = [w for _ in range(rng.randint(1, 4)) for w in rng.choice([words(rng.randint(1, 50)), rng.choice(passages)])]
        rows.append((i * 7 % 1009, "".join(w + chr(rng.choice(SPACES)) for w in parts)))
    rows.append((5000, rows[20][1]))
    rows.append((5001, " ".join(words(150_000) + passages[3])))
    rng.shuffle(rows)
    return rows


def test_removed_words_equal_brute_force(make_docs, words):
    rows = corpus(words, 1)
    assert digests(make_docs(rows).repartition(6)) == brute(rows)
    assert digests(make_docs(rows[:60]).repartition(3), 5) == brute(rows[:60], 5)


def test_spans_point_at_equal_words(make_docs, words):
    rows = corpus(words, 2)
    texts = {i: (t or "").split() for i, t in rows}
    spans = repeated_spans(make_docs(rows)).collect()
    assert spans
    for s in spans:
        assert s.source_id < s.doc_id
        found = texts[s.source_id][s.source_start : s.source_start + s.words]
        assert texts[s.doc_id][s.start : s.start + s.words] == found


def test_documents_lose_only_repeats(make_docs, words):
    a, b = " ".join(words(40)), "kept  as\nit is"
    docs = make_docs([(1, a), (2, a), (3, f"{b}\t{a} end"), (4, b), (4, b), (None, a), (6, None)])
    out = without_repeats(docs)
    assert out.columns == docs.columns
    got = sorted((r.doc_id or -1, r.text, r.n_chars) for r in out.collect() if r.text is not None)
    assert got == [(-1, a, len(a)), (1, a, len(a)), (3, "kept as it is end", 17), (4, b, 14), (4, b, 14)]
    assert without_repeats(make_docs([])).collect() == []
