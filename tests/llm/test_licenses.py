from __future__ import annotations

import random
import re
import time

import pytest

from tablediff.llm.licenses import LICENSES, NOTICES, PHRASES, detect, license_notices, license_rules, scan

RULES = license_rules()


@pytest.mark.parametrize(
    "text, labels",
    [
        ("licensed under the apache license version 2 0", ["apache-2.0"]),
        ("spdx license identifier gpl 3 0 or later", ["gpl-3.0"]),
        ("the gnu lesser general public license version 2 1", ["lgpl-2.1"]),
        ("gnu general public license", ["gpl"]),
        ("cc by sa 4 0 and mit license", ["cc-by-sa-4.0", "mit"]),
        ("creative commons attribution 4 0 international", ["cc-by-4.0"]),
        ("under the asl", ["apache"]),
        ("do what the fuck you want to public license", ["wtfpl"]),
        ("this general text has no licensing", []),
    ],
)
def test_stronger_rules_suppress_what_they_contain(text, labels):
    assert [d[2] for d in detect(text.encode(), RULES)] == labels


def test_suppression_equals_comparing_all_detections():
    rng = random.Random(9)
    parts = ["gnu", "general public license", "lesser", "version 2", "3 0", "licensed under the", "cc by sa", "4 0", "mit license", "x", "apache license"]
    for _ in range(300):
        words = " ".join(rng.choices(parts, k=12)).encode()
        found = [(m.start(), m.end(), r.label, r.priority) for r in RULES for m in r.pattern.finditer(words)]
        kept = []
        for d in sorted(found, key=lambda d: (-d[3], d[0] - d[1], d[0], d[2])):
            if not any(k[0] <= d[0] and d[1] <= k[1] for k in kept):
                kept.append(d)
        assert detect(words, RULES) == sorted(kept)


def test_a_hundred_thousand_notices_in_one_text(make_docs):
    start = time.monotonic()
    (row,) = scan(make_docs([(1, "licensed under the MIT license, " * 100_000)])).collect()
    assert len(row.detections) == 100_000 and row.detections[-1].word == 499_995
    assert time.monotonic() - start < 60


def shortest_matches():
    """For every alternative of every license and notice, a text that holds nothing else."""
    for label, names in [(label, names) for label, (names, _) in LICENSES.items()] + [(label, names) for label, names, _ in NOTICES]:
        flat = re.sub(r"\([^()]*\)\?", "", re.sub(r"\([^()]*\)\?", "", names)).replace("[sc]", "s").replace(" ?", " ")
        flat = flat.replace("( [0-9]{4})+", " 1999")
        for alternative in re.sub(r"\(([^()|]*)\|[^()]*\)", r"\1", flat).split("|"):
            yield label, alternative.strip()


def test_every_name_is_found_alone(make_docs):
    texts = list(shortest_matches())
    found = scan(make_docs([(i, text.upper().replace(" ", "-")) for i, (_, text) in enumerate(texts)])).collect()
    missed = [texts[r.doc_id] for r in found if texts[r.doc_id][0] not in [d.label for d in r.detections]]
    assert len(found) == len(texts) and not missed


def test_there_are_hundreds_of_ordered_rules():
    assert len(RULES) > 300
    assert [r.priority for r in RULES] == sorted((r.priority for r in RULES), reverse=True)


def test_phrases_equal_brute_force(spark, make_docs, words, tmp_path):
    rng = random.Random(1)
    parts = ["CC-BY", "cc\nby", "ccé by", "cc by4", "General  public/License", "ALL rights, reserved.", "all rights", "É", "by", "cc", "cc by cc by"]
    rows = [(i, "".join(rng.choice([*parts, *words(4)]) + rng.choice(" .-_\n") for _ in range(rng.randint(0, 30)))) for i in range(300)]
    rows += [(900, None), (901, " ".join(words(60_000)) + " cc by")]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in license_notices(spark, str(tmp_path)).collect()}
    for i, text in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())] for at in range(len(found)) if found[at : at + n] == phrase.split()]
        at = [p for p, _ in places]
        r = got[i]
        want = (len(found), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want, text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_empty_table(make_docs):
    assert scan(make_docs([])).collect() == []
