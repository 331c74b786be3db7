"""Whole-table set comparison on the edge-case pair, plus its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import tablediff as td
from pairs import edge_pair


def _ids(df, side):
    return sorted(
        (r["id"] for r in df.where(F.col("src") == side).collect()),
        key=lambda v: (v is None, v),
    )


def test_one_sided_rows_of_edge_pair(spark):
    left, right = edge_pair(spark)
    diff = td.table_diff(left, right, order_columns=["id"])
    # city and TOWN do not match by name, so only id, name, amount are compared
    assert _ids(diff, "left") == [3, 5, 6, 9, 11]
    assert _ids(diff, "right") == [3, 5, 7, 9, 11]


def test_renamed_column_is_compared(spark):
    left, right = edge_pair(spark)
    diff = td.table_diff(left, right, right_renames={"TOWN": "city"})
    assert _ids(diff, "left") == [3, 5, 6, 9, 10, 11]
    assert _ids(diff, "right") == [3, 5, 7, 9, 10, 11]


def test_output_uses_left_names_and_sorted_columns(spark):
    left, right = edge_pair(spark)
    diff = td.table_diff(left, right)
    assert diff.columns == ["src", "amount", "id", "name"]


def test_strings_are_trimmed_in_output(spark):
    left, right = edge_pair(spark)
    rows = td.table_diff(left, right).where("id = 11").collect()
    assert {r["name"] for r in rows} == {"Hy", "Hy\t"}


def test_sorted_by_order_columns_then_side(spark):
    left, right = edge_pair(spark)
    rows = td.table_diff(left, right, order_columns=["id desc"]).collect()
    keys = [(r["id"], r["src"]) for r in rows]
    assert keys[0] == (11, "left") and keys[1] == (11, "right")
    ids = [k[0] for k in keys]
    assert ids == sorted(ids, reverse=True)


def test_labels_and_side_column(spark):
    left, right = edge_pair(spark)
    diff = td.table_diff(left, right, labels=("Fab", "SAS"), src_column="origin")
    assert {r["origin"] for r in diff.collect()} == {"Fab", "SAS"}


def test_side_column_collision_raises(spark):
    left = spark.createDataFrame([(1, "a")], "id int, src string")
    right = spark.createDataFrame([(1, "a")], "id int, SRC string")
    with pytest.raises(ValueError, match="side column"):
        td.table_diff(left, right)


def test_set_semantics_ignore_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    right = spark.createDataFrame([(1,), (2,), (2,), (2,)], "x int")
    assert td.table_diff(left, right).count() == 0
    mult = td.row_multiplicity_diff(left, right).orderBy("x").collect()
    assert [(r["x"], r["cnt_1"], r["cnt_2"]) for r in mult] == [(1, 2, 1), (2, 1, 3)]


def test_self_diff_is_empty(spark):
    left, _ = edge_pair(spark)
    assert td.table_diff(left, left).count() == 0


def test_swapping_sides_swaps_tags(spark):
    left, right = edge_pair(spark)
    # the output takes the first input's spellings, so compare by position: src, amount, id, name
    a = {(r[0], r[2], r[3]) for r in td.table_diff(left, right).collect()}
    b = {(r[0], r[2], r[3]) for r in td.table_diff(right, left).collect()}
    swap = {"left": "right", "right": "left"}
    assert {(swap[s], i, n) for s, i, n in b} == a


def test_union_equals_both_directions(spark):
    left, right = edge_pair(spark)
    u = td.union_of_differences(left, right).collect()
    lo = td.left_only(left, right).collect()
    ro = td.right_only(left, right).collect()
    assert len(u) == len(lo) + len(ro)
    assert {tuple(r)[1:] for r in u if r["src"] == "left"} == {tuple(r) for r in lo}


def test_nan_and_negative_zero_are_equal(spark):
    left = spark.createDataFrame([(1, float("nan")), (2, -0.0)], "k int, v double")
    right = spark.createDataFrame([(1, float("nan")), (2, 0.0)], "k int, v double")
    assert td.table_diff(left, right).count() == 0


def test_decimal_scale_and_int_widths_compare_by_value(spark):
    left = spark.createDataFrame([(1, "1.0")], "k int, v string").select(
        "k", F.col("v").cast("decimal(5,1)").alias("v")
    )
    right = spark.createDataFrame([(1, "1.00")], "k bigint, v string").select(
        "k", F.col("v").cast("decimal(6,2)").alias("v")
    )
    assert td.table_diff(left, right).count() == 0


def test_arrays_and_structs_compare_whole(spark):
    schema = "k int, a array<string>, s struct<x:string,y:string>"
    left = spark.createDataFrame([(1, ["p", "q"], ("u", " v")), (2, [], None)], schema)
    right = spark.createDataFrame([(1, ["p", "q"], ("u", "v")), (2, [], None)], schema)
    diff = td.table_diff(left, right).collect()
    # nested strings are not trimmed
    assert sorted(r["k"] for r in diff) == [1, 1]


def test_map_column_is_rejected_unless_ignored(spark):
    schema = "k int, m map<string,string>"
    left = spark.createDataFrame([(1, {"a": "b"})], schema)
    with pytest.raises(ValueError, match="M"):
        td.table_diff(left, left)
    assert td.table_diff(left, left, ignore_columns=["m"]).count() == 0


def test_no_common_columns_raises(spark):
    left = spark.createDataFrame([(1,)], "a int")
    right = spark.createDataFrame([(1,)], "b int")
    with pytest.raises(ValueError, match="no common columns"):
        td.table_diff(left, right)


def test_dotted_and_spaced_names(spark):
    left = spark.createDataFrame([(1, "x")], "`a.b` int, `c d` string")
    right = spark.createDataFrame([(1, "y")], "`A.B` int, `C D` string")
    diff = td.table_diff(left, right).collect()
    assert len(diff) == 2 and diff[0]["a.b"] == 1


def test_empty_side(spark):
    left, right = edge_pair(spark)
    empty = right.limit(0)
    assert td.table_diff(left, empty).count() == left.distinct().count()


def test_output_names_relabel_after_matching(spark):
    left, right = edge_pair(spark)
    diff = td.table_diff(left, right, output_names={"id": "record_id", "NAME": "label"})
    assert diff.columns == ["src", "amount", "record_id", "label"]


def test_row_counts_and_diff_count(spark):
    left, right = edge_pair(spark)
    counts = td.source_row_counts(left, right).first()
    assert (counts["row_cnt_1"], counts["row_cnt_2"]) == (12, 11)
    assert td.diff_count(td.table_diff(left, right)).first()["diff_count"] == 10


def test_ignoring_more_columns_never_adds_keys(spark):
    left, right = edge_pair(spark)
    all_ids = {r["id"] for r in td.table_diff(left, right).collect()}
    fewer = {r["id"] for r in td.table_diff(left, right, ignore_columns=["name"]).collect()}
    assert fewer <= all_ids


def test_report_counts_are_observed_in_the_same_run(spark):
    left, right = edge_pair(spark)
    report = td.api.table_diff_report(left, right)
    rows = report.rows.collect()
    assert report.counts() == {"left_rows": 12, "right_rows": 11, "diff_rows": len(rows)}


def test_left_rows_sort_first_whatever_the_labels(spark):
    left, right = edge_pair(spark)
    rows = td.table_diff(left, right, labels=("zeta", "alpha"), order_columns=["id"]).collect()
    pairs_by_id = {}
    for r in rows:
        pairs_by_id.setdefault(r["id"], []).append(r["src"])
    assert pairs_by_id[3] == ["zeta", "alpha"]
