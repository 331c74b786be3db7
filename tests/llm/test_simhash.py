from __future__ import annotations

import random

import pytest
import xxhash

from tablediff.llm.simhash import first_of_each_group, ring_links, simhash_groups, text_simhash


def plain_simhash(text, words=3):
    parts = [w for w in (text or "").encode().lower().split()]
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + words]), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def components(prints, bits):
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


@pytest.mark.parametrize("text", ["", " \t", "One", "one two", "One TWO\vthree  four x É", "a " * 70000])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert text_simhash(text.encode(), 3) % 2**64 == plain_simhash(text)


def test_groups_equal_brute_force(make_docs, words):
    base = words(400)
    rows = [(0, None), (1, ""), (2, " ".join(base)), (3, " ".join(base)), (4, "single")]
    for i in range(5, 150):
        copy = list(base)
        copy[i % 400] = "x%d" % (i % 40)
        rows.append((i, " ".join(copy if i % 3 else words(30))))
    got = {r.doc_id: r for r in simhash_groups(make_docs(rows)).collect()}
    prints = {i: plain_simhash(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == components(prints, 2)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_crowded_keys_lose_no_link(spark, bits):
    rng = random.Random(bits)
    center = rng.getrandbits(64)
    values = {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(300)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    links = [(r.a, r.b) for r in ring_links(prints, bits).collect()]
    assert all((a % 2**64 ^ b % 2**64).bit_count() <= bits for a, b in links)
    root = {v: v for v in signed}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert {v: find(v) for v in signed} == {
        k: v for k, v in components({v: v % 2**64 for v in signed}, bits).items()
    }


def test_one_document_of_each_group_stays(spark, make_docs, words):
    text, other = " ".join(words(50)), " ".join(words(50))
    docs = make_docs([(5, text), (3, text), (3, text), (9, other), (None, other), (7, None)])
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 7, 9]


def test_empty_table(make_docs):
    assert simhash_groups(make_docs([])).collect() == []
