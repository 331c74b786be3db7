"""Approximate and hash-based checks against brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

import tablediff as td
from tablediff.operators import sketches
from tablediff.plans.align import align
from pairs import edge_pair


def test_fingerprint_equal_multisets(spark):
    left, _ = edge_pair(spark)
    shuffled = left.orderBy(F.rand(7))
    assert sketches.multiset_fingerprint(align(left, shuffled)).first()["same"] is True


def test_fingerprint_counts_repeats_and_null_positions(spark):
    a = spark.createDataFrame([(1, None), (None, 1)], "x int, y int")
    b = spark.createDataFrame([(None, 1), (1, None)], "x int, y int")
    swapped = spark.createDataFrame([(1, None), (1, None)], "x int, y int")
    assert sketches.multiset_fingerprint(align(a, b)).first()["same"] is True
    assert sketches.multiset_fingerprint(align(a, swapped)).first()["same"] is False
    once = spark.createDataFrame([(1, 2)], "x int, y int")
    twice = spark.createDataFrame([(1, 2), (1, 2)], "x int, y int")
    assert sketches.multiset_fingerprint(align(once, twice)).first()["same"] is False


def test_fingerprint_normalises_like_the_diff(spark):
    a = spark.createDataFrame([(1, " x ", -0.0, float("nan"))], "k int, s string, d double, n double")
    b = spark.createDataFrame([(1, "x", 0.0, float("nan"))], "k bigint, s string, d double, n double")
    assert sketches.multiset_fingerprint(align(a, b)).first()["same"] is True


def test_fingerprint_empty_sides(spark):
    a = spark.createDataFrame([], "k int")
    b = spark.createDataFrame([(1,)], "k int")
    assert sketches.multiset_fingerprint(align(a, a)).first()["same"] is True
    assert sketches.multiset_fingerprint(align(a, b)).first()["same"] is False


def test_drilldown_equals_brute_force_keys(spark):
    left, right = edge_pair(spark)
    al = align(left, right)
    found = {tuple(r) for r in sketches.checksum_drilldown(al, ["id"], buckets=8).collect()}
    brute = {(r["id"],) for r in td.table_diff(left, right).collect()}
    assert found == brute


def test_drilldown_on_generated_rows(spark):
    base = spark.range(0, 2000).select(
        (F.col("id") % 500).alias("k"), (F.col("id") % 7).alias("v"), F.lit(" a").alias("s")
    )
    changed = base.withColumn("v", F.when(F.col("k").isin(3, 250), F.col("v") + 1).otherwise(F.col("v")))
    changed = changed.union(spark.createDataFrame([(None, 1, "a")], "k bigint, v bigint, s string"))
    al = align(base, changed)
    found = {r["k"] for r in sketches.checksum_drilldown(al, ["k"], buckets=64).collect()}
    brute = {r["k"] for r in td.table_diff(base, changed).collect()}
    assert found == brute == {3, 250, None}


def test_key_overlap_within_tolerance(spark):
    left = spark.range(0, 120_000).select(F.col("id").alias("k"))
    right = spark.range(20_000, 150_000).select(F.col("id").alias("K"))
    row = sketches.key_overlap(left, right, "k", "K").first()
    for got, exact in ((row["left_ids"], 120_000), (row["right_ids"], 130_000), (row["common_ids"], 100_000)):
        assert abs(got - exact) <= 0.05 * exact


def test_key_sample_is_decided_by_value(spark):
    df = spark.range(0, 50_000)
    a = {r["id"] for r in df.where(sketches.key_sample(F.col("id"), 0.1)).collect()}
    b = {r["id"] for r in df.where(sketches.key_sample(F.col("id").cast("bigint"), 0.1)).collect()}
    assert a == b and 4_000 < len(a) < 6_000
