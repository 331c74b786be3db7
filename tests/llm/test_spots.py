from __future__ import annotations

import hashlib
import random

import pytest

from tablediff.llm import spots
from tablediff.llm.spots import COMMON, common_words, compare_with_next, fingerprint, likeness, signatures, similar_texts


def prose(words, rng, n):
    common = sorted(COMMON)
    return " ".join(rng.choice(common) if rng.random() < 0.3 else w for w in words(n))


@pytest.mark.parametrize("rows_per_range", [7, 1000])
def test_every_document_meets_the_next(make_docs, words, monkeypatch, rows_per_range):
    monkeypatch.setattr(spots, "RANGE_ROWS", rows_per_range)
    rng = random.Random(1)
    rows = [(i * 3, prose(words, rng, rng.randint(0, 80))) for i in range(200)] + [(-5, None), (-6, "é𝒳"), (-7, prose(words, rng, 9000))]
    got = {r.doc_id: r for r in compare_with_next(make_docs(rows).repartition(5)).collect()}
    common = common_words(make_docs(rows))
    line = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(line, line[1:] + line[:1]):
        text, after = text or "", after or ""
        n = len(text) // 3
        changed = text[: len(text) - n] + after[:n]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert r.fingerprint == fingerprint(signatures(text, common))
        assert r.near_edited == likeness(signatures(text, common), signatures(changed, common))
        assert r.near_next == likeness(signatures(text, common), signatures(after, common))


def test_texts_without_known_common_words_survive_edits(make_docs):
    # Words made up for this test.
    rows = [(i, " ".join(f"{('ka', 'lo', 'mi')[j % 3]} w{i}x{j} v{i}x{j}" for j in range(60))) for i in range(20)]
    rows += [(20, " ".join(f"item{j}" for j in range(40))), (21, "the " * 60)]
    assert common_words(make_docs(rows)) >= {"ka", "lo", "mi"}
    got = compare_with_next(make_docs(rows)).collect()
    assert len(got) == 22 and all(r.near_edited > (0 if r.doc_id == 21 else 0.3) for r in got)  # 21 has one chain only


def test_odd_tables(make_docs):
    assert compare_with_next(make_docs([])).collect() == []
    (only,) = compare_with_next(make_docs([(1, "one the two three")])).collect()
    assert only.near_next == 1
    copies = compare_with_next(make_docs([(1, "x"), (1, "x"), (None, "x")])).collect()
    assert [(r.fingerprint, r.near_next) for r in copies] == [(fingerprint(signatures("x")), 1.0)] * 3


def test_similar_texts_equal_brute_force(make_docs, words):
    rng = random.Random(2)
    base = prose(words, rng, 300).split()
    rows = [(0, None), (1, ""), (2, " ".join(base)), (3, " ".join(base))]
    for i in range(4, 90):
        copy = list(base)
        for at in rng.sample(range(300), rng.randint(0, 25)):
            copy[at] = "changed%d" % i
        rows.append((i, " ".join(copy) if i % 2 else prose(words, rng, 40)))
    sets = {i: signatures(t or "") for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and likeness(sets[a], sets[b]) >= 0.8:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in similar_texts(make_docs(rows)).collect()} == root
