"""One-to-one pairing of records: equal to the best of all possible pairings."""

from __future__ import annotations

import random
from functools import cache

from pyspark.sql import functions as F

from tablediff.migration.corrections import record_pairing
from tablediff.operators.pairing import best_pairs, components, one_to_one
from tablediff.plans.align import align


def greatest_sum(gains: dict[int, dict[int, int]]) -> int:
    """Tries every pairing."""
    left = sorted(gains)

    @cache
    def best(i: int, taken: frozenset) -> int:
        if i == len(left):
            return 0
        return max([best(i + 1, taken), *(g + best(i + 1, taken | {b}) for b, g in gains[left[i]].items() if b not in taken)])

    return best(0, frozenset())


def test_best_pairs_reach_the_greatest_sum():
    rng = random.Random(3)
    for _ in range(1500):
        rights = range(rng.randint(1, 7))
        gains = {a: {b: rng.randint(1, rng.choice([2, 16])) for b in rights if rng.random() < 0.6} for a in range(rng.randint(1, 7))}
        pairs = best_pairs(gains)
        assert len(set(pairs.values())) == len(pairs)
        assert sum(gains[a][b] for b, a in pairs.items()) == greatest_sum(gains), gains


def test_components_of_chains_and_rings(spark):
    chain = [(f"{i:03}", f"{i + 1:03}") for i in range(100)] + [("x1", "x2"), ("x2", "x3"), ("x3", "x1")]
    random.Random(1).shuffle(chain)
    got = dict(map(tuple, components(spark.createDataFrame(chain, "a string, b string")).collect()))
    assert got == {**{f"{i:03}": "000" for i in range(101)}, "x1": "x1", "x2": "x1", "x3": "x1"}


def test_pairing_equals_the_best_of_all(spark):
    rng = random.Random(4)
    left, right = [], []
    for world in range(80):  # records of different worlds share no match value
        # few values, so that many records share one, and a default time that a third of them have
        numbers, times = [f"{world}-{i}" for i in range(rng.randint(1, 9))], [f"{world} {i}" for i in range(rng.randint(1, 9))]
        first = len(left)

        def record(i: int) -> tuple:
            at = rng.choice([f"{world} default", rng.choice(times), rng.choice(times), None])
            return i, rng.choice([*numbers, "", " ", None]), at, rng.randint(0, 2), rng.choice([None, "x", "y"])

        left += [record(first + i) for i in range(8)]
        right += [(10_000 + len(right) + i, *rng.choice([record(0), rng.choice(left[first:])])[1:]) for i in range(9)]
    schema = "id int, no string, at string, u int, v string"
    frames = [spark.createDataFrame(rows + rows[:40], schema) for rows in (left, right)]
    got = one_to_one(align(*frames, ignore_columns=["id"]), ["no", "at"], {"a": F.col("id")}, {"b": F.col("id")}, group_pairs=50).collect()
    trim = lambda r: [x.strip(" ") if isinstance(x, str) else x for x in r]
    gains = {a[0]: {} for a in left}
    for a in map(trim, left):
        for b in map(trim, right):
            if any(a[i] == b[i] and a[i] for i in (1, 2)):
                gains[a[0]][b[0]] = sum(p == q for p, q in zip(a[1:], b[1:]))
    assert len({r.a for r in got}) == len({r.b for r in got}) == len(got)
    assert all(gains[r.a][r.b] == r.agreeing for r in got)
    assert sum(r.agreeing for r in got) == sum(gains[a][b] for b, a in best_pairs(gains).items())


def test_policies_get_their_own_records_back(spark, small):
    rows = record_pairing(spark, small).collect()
    assert len({r.id_policy_version for r in rows}) == len(rows) > 400
    same = sum(r.id_policy_version == r.migrated_id for r in rows)
    assert same / len(rows) > 0.95
