"""Sets of results that appear as a whole, and columns by which records can be paired."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tablediff.migration import claims, policy, policy_sql
from tablediff.operators import discovery
from tablediff.operators.discovery import pairing_columns
from tablediff.operators.publish import Publication
from tablediff.plans.align import align


def test_readers_see_whole_sets_only(spark, tmp_path):
    publication = Publication(spark, str(tmp_path / "sets"))
    with pytest.raises(ValueError, match="nothing is published"):
        publication.parts()
    for n in (1, 2):
        stage = publication.stage()
        saved = stage.save("a", spark.range(n))
        stage.save("b", saved.selectExpr("id + 10 AS id"))
        if n == 1:
            stage.publish()
            reader = publication.parts()
        # the second run stops here, or is not ready yet
        assert {p: df.count() for p, df in publication.parts().items()} == {"a": 1, "b": 1}
    stage.publish()
    assert {p: df.count() for p, df in publication.parts().items()} == {"a": 2, "b": 2}
    assert reader["a"].count() == 1  # a reader keeps the set it began with


def test_published_comparison(spark, small, tmp_path):
    for _ in range(2):
        assert_same_rows(policy.published_comparison(spark, small, str(tmp_path / "x")), policy_sql.POLICY_COMPARISON_SIZES, small)
    parts = Publication(spark, str(tmp_path / "x")).parts()
    assert_same_rows(parts["diff"], policy_sql.POLICY_CELLS, small)
    assert parts["right"].columns == [c for c in parts["right"].columns if c.isupper()]


def brute_force(left, right, names, most, share):
    found, out = [], set()
    for size in range(1, most + 1):
        for s in combinations(range(len(names)), size):
            if any(set(f) <= set(s) for f in found):
                continue
            values = [[str(tuple(r[i] for i in s)) for r in rows if all(r[i] is not None for i in s)] for rows in (left, right)]
            pairs = sum(values[0].count(v) == 1 == values[1].count(v) for v in set(values[0]))
            if pairs >= share * len(left):
                found.append(s)
                out.add((tuple(names[i] for i in s), pairs, pairs / len(left)))
    return out


@pytest.mark.parametrize("share", [0.5, 0.9])
def test_discovery_equals_trying_all_sets(spark, share):
    rng = random.Random(11)
    left = [(i % 60, i // 60, rng.randint(0, 400), rng.choice(["a", "b", None]), [i % 7, None]) for i in range(180)]
    right = [(a, b, c if rng.random() < 0.8 else -1, d, e) for a, b, c, d, e in left if rng.random() < 0.98]
    schema = "a int, b bigint, c int, d string, e array<int>"
    frames = [spark.createDataFrame(r + r[:9], schema) for r in (left, right)]
    got = pairing_columns(align(frames[0], frames[1].toDF(*"ABCDE")), 3, share).collect()
    want = brute_force(left, right, "ABCDE", 3, share)
    assert {(tuple(r[0]), r[1], r[2]) for r in got} == want and want


def test_discovery_sends_few_values(spark, monkeypatch):
    left = [(i, i // 2, i % 2, i % 40, i % 9) for i in range(400)]
    right = [(-i, b, c, d, e) for i, b, c, d, e in left]
    al = align(*(spark.createDataFrame(rows, "a int, b int, c int, d int, e int") for rows in (left, right)))
    # partners lie together, so that their counts are added up before they are sent
    rows = discovery._hashed_rows(al, al.columns).select("v1", F.spark_partition_id().alias("at"))
    assert rows.groupBy("v1").agg(F.countDistinct("at").alias("n")).where("n > 1").isEmpty()
    counted = []
    count = discovery._value_counts
    monkeypatch.setattr(discovery, "_value_counts", lambda rows, sets, *part: counted.append((part, set(sets.values()))) or count(rows, sets, *part))
    assert {tuple(r[0]) for r in pairing_columns(al, 2).collect()} == {("B", "C"), ("B", "D"), ("B", "E")}
    last = [sets for (_, high), sets in counted if high == discovery.CUTS[-1]][1]
    assert {(1, 2), (1, 3), (1, 4)} <= last < counted[1][1]


def test_claim_lines_pair_by_their_key(spark, small):
    got = {tuple(r.key_columns): r.share for r in claims.join_key_discovery(spark, small).collect()}
    assert got[("CLAIM_ID", "LINE_NO")] > 0.95 and all(0.95 <= s <= 1 for s in got.values())
    empty = spark.createDataFrame([], "a int")
    assert pairing_columns(align(empty, empty)).isEmpty()
