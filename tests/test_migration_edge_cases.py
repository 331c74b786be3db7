"""Cases that real migrations bring: signed zeros, nested NULLs, large configuration, failing pairs."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

import tablediff as td
from tablediff.functions.cells import distinct_rows
from tablediff.migration import common, pairs, policy
from tablediff.operators.setdiff import sort_columns


def copy_tables(spark, small, folder, *names):
    for name in names:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_renames_of_other_tables_set_no_limit(spark, small, tmp_path):
    renames = spark.read.parquet(f"{small}/column_renames.parquet")
    other = spark.range(10_001).select(
        (F.col("id") + 100).cast("int").alias("rename_id"), F.lit("other").alias("table_name"), F.lit("left").alias("side"),
        F.concat(F.lit("c"), "id").alias("original_name"), F.concat(F.lit("d"), "id").alias("common_name"),
    )
    renames.unionByName(other).write.parquet(f"{tmp_path}/column_renames.parquet")
    for table in ("policy_src", "policy_tgt"):
        assert common.renames_for(spark, str(tmp_path), table) == common.renames_for(spark, small, table)


def test_signed_zeros_keep_their_text(spark):
    left = spark.createDataFrame([(1, -0.0), (1, -0.0), (2, 0.0), (2, -0.0)], "id int, v double")
    right = spark.createDataFrame([(1, 1.5), (2, 1.5)], "id int, v double")
    rows = td.keyed_diff_long(left, right, keys=["id"], only_diff=True).collect()
    assert sorted((r[0], r.VAL_1) for r in rows) == [(1, "-0.0"), (1, "-0.0"), (2, "-0.0"), (2, "0.0")]
    assert sorted(r.n for r in distinct_rows(left, "n").collect()) == [1, 1, 2]


@pytest.mark.parametrize(
    "kind, a, b",
    [
        ("array<string>", ["a", None], [None, "a"]),
        ("array<string>", [], [None]),
        ("struct<x: string, y: string>", (None, "x"), ("x", None)),
        ("array<array<int>>", [[None], []], [[], [None]]),
    ],
)
def test_fingerprints_see_where_nested_nulls_are(spark, kind, a, b):
    left, right = (spark.createDataFrame([(1, v)], f"id int, v {kind}") for v in (a, b))
    assert not td.same_rows(left, right).first()[0]
    assert td.same_rows(left, left).first()[0]


def test_sort_expressions(spark):
    rows = spark.createDataFrame([("b", 1), ("A", 2), (None, 3)], "v string, n int")
    order = lambda *e: [r.n for r in rows.orderBy(*sort_columns(e)).collect()]
    assert order("upper(v)") == [3, 2, 1]
    assert order("upper(v) DESC nulls first") == [3, 1, 2]
    assert order("-n") == order("n desc") == [3, 2, 1]
    with pytest.raises(ParseException):
        order("v descending")


def test_an_existing_diff_stays(spark, small):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_diffs")
    first = policy.persist_diff_create(spark, small, database="kept_diffs").count()
    with pytest.raises(AnalysisException):
        policy.persist_diff_create(spark, small, database="kept_diffs")
    assert spark.table("kept_diffs.policy_src_diff").count() == first


def test_one_failing_pair_does_not_stop_the_others(spark, small, tmp_path):
    copy_tables(spark, small, tmp_path, "policy_src", "policy_tgt", "claim_src", "claim_tgt")
    specs = spark.read.parquet(f"{small}/pair_spec.parquet")
    bad = specs.limit(1).withColumns({"pair_id": F.lit(0), "pair_name": F.lit("lost"), "left_table": F.lit("nowhere")})
    bad.unionByName(specs).write.parquet(f"{tmp_path}/pair_spec.parquet")
    with pytest.raises(ValueError, match=r"^pair 0 \(lost\): unknown table 'nowhere'$"):
        pairs.pair_spec_summary(spark, str(tmp_path))
    for r in specs.collect():
        assert spark.catalog.tableExists(f"{r.pair_name}_{r.pair_id}_diff")
