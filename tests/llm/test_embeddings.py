from __future__ import annotations

import numpy as np
import pytest

from tablediff.llm import embeddings
from tablediff.llm.embeddings import cover_tree, embedding_links

SCHEMA = "vec_id bigint, embedding array<float>, label int, copies int, side int"


def brute(rows, cosine):
    good = {i: (l, np.array(v, dtype=np.float64)) for i, v, l, *_ in rows if v and l is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {r[0]: [] for r in rows}
    for i, (l, v) in good.items():
        for j, (m, w) in good.items():
            if i != j and l == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i].append(j)
    root = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in root:
                root[j] = i
                todo += links[j]
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


@pytest.mark.parametrize("block", [15, 1000])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(12, 8))
    rows = []
    for i in range(260):
        v = centers[i % 12] + rng.normal(size=8) * rng.choice([0, 0.05, 0.3, 1])
        rows.append((i * 3, v.astype(np.float32).tolist(), int(i % 5 == 0), 1, 1))
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, rows[3][1][:5], rows[4][1], [1e-30] * 8, [1e30] * 8]
    rows += [(2000 + i, v, 0, 1, 1) for i, v in enumerate(odd)] + [(3000, rows[4][1], None, 1, 1)]
    got = embedding_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == brute(rows, 0.93)


def test_levels_are_nested_and_cover():
    vectors = np.random.default_rng(2).normal(size=(80, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    levels = cover_tree(vectors)
    for depth, level in enumerate(levels):
        assert sorted(np.concatenate(level.members)) == list(range(80))
        assert (level.radius <= 2 / 2**depth + 1e-9).all()
        for center, radius, members in zip(level.center, level.radius, level.members):
            assert center in members
            assert np.linalg.norm(vectors[members] - vectors[center], axis=1).max() <= radius + 1e-6
        for p, children in enumerate(level.children):
            below = levels[depth + 1]
            assert sorted(level.members[p]) == sorted(np.concatenate([below.members[c] for c in children]))
            assert level.center[p] in below.center[children]


def test_empty_table(spark):
    assert embedding_links(spark.createDataFrame([], SCHEMA)).collect() == []
