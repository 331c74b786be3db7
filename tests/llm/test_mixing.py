from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablediff.llm.mixing import mix, mixed_documents, source_targets


def reshared(sizes, weights, share, most):
    """Targets by cutting and resharing until none is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 5, 100, 4000, rng.randint(1, 900)]) for s in ["b", "a", "Z", "é", "𝒳", None, "ﬁ"]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), 1.5, 2.0).collect()}
    assert got == pytest.approx(reshared(sizes, (5, 2, 1), 1.5, 2.0))


def test_mix_comes_near_every_target(make_docs, words):
    rng = random.Random(1)
    source = {i: None if i % 50 == 0 else "hot" if i % 3 else f"s{i % 7}" for i in range(3000)}
    docs = make_docs([(i, " ".join(words(rng.choice([1, 20, 60])))) for i in range(3000)], source=source)
    mixed = mix(docs, (5, 2, 1), 1.5, 2.0)
    taken, target = defaultdict(int), {}
    for r in mixed.collect():
        taken[source[r.doc_id]] += r.copies * r.size
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    assert sorted(mixed.collect()) == sorted(mix(docs.repartition(7), (5, 2, 1), 1.5, 2.0).collect())


def test_rows_follow_the_mix(spark, make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (2, None), (None, "c d e"), (4, "")], source={1: "x"})
    taken = {r.doc_id: r for r in mix(docs, (5, 2, 1), 1.5, 2.0).collect()}
    assert {i: r.size for i, r in taken.items()} == {1: 2, 2: 0, None: 2, 4: 0}
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} <= {1, 2, None, 4}


def test_empty_table(spark, make_docs):
    assert mixed_documents(make_docs([])).collect() == []
