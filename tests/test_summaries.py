"""The summary and sketch operators of the public API on the edge-case pair."""

from __future__ import annotations

import tablediff as td
from pairs import edge_pair


def test_key_presence_and_duplicates(spark):
    left, right = edge_pair(spark)
    rows = {(r["side"], r["id"]) for r in td.key_presence(left, right, ["id"]).collect()}
    assert rows == {("left", 6), ("right", 7), ("left", None), ("right", None)}
    dup = td.duplicate_keys(left, ["ID"]).collect()
    assert [(r["id"], r["row_count"], r["distinct_rows"]) for r in dup] == [(8, 2, 1)]


def test_key_mismatch_summary_and_scorecard(spark):
    left, right = edge_pair(spark)
    by_key = {r["id"]: r for r in td.key_mismatch_summary(left, right, ["id"]).collect()}
    assert by_key[8]["pairs"] == 2 and by_key[8]["diff_cells"] == 0
    assert by_key[3]["diff_columns"] == ["AMOUNT"]
    score = td.reconciliation_summary(left, right, ["id"]).first().asDict()
    assert score == {
        "left_rows": 12, "right_rows": 11, "left_distinct": 11, "right_distinct": 11,
        "left_only": 5, "right_only": 5, "matched_pairs": 10, "pairs_with_diff": 4,
        "diff_cells": 4,
    }


def test_null_breakdown_sums_to_pairs(spark):
    left, right = edge_pair(spark)
    for r in td.null_breakdown(left, right, ["id"]).collect():
        assert r["both_null"] + r["left_null"] + r["right_null"] + r["same_value"] + r["diff_value"] == 10
    name = {r["COL_NM"]: r for r in td.null_breakdown(left, right, ["id"]).collect()}["NAME"]
    assert (name["both_null"], name["left_null"], name["diff_value"]) == (1, 1, 2)


def test_value_mapping_of_renamed_column(spark):
    left, right = edge_pair(spark)
    rows = {(r["value_1"], r["value_2"]): r for r in
            td.value_mapping(left, right, ["id"], "city", right_renames={"TOWN": "city"}).collect()}
    assert rows[("Oslo", "Oslo")]["is_primary"] and rows[("Oslo", "Oslo")]["pairs"] == 9
    assert not rows[("Oslo", "Rome")]["is_primary"]


def test_sketch_operators(spark):
    left, right = edge_pair(spark)
    assert td.same_rows(left, left).first()["same"] is True
    assert td.same_rows(left, right).first()["same"] is False
    overlap = td.key_overlap(left, right, "id", "ID").first()
    assert (overlap["left_ids"], overlap["right_ids"], overlap["common_ids"]) == (10.0, 10.0, 9.0)
    keys = {r["id"] for r in td.differing_keys(left, right, ["id"]).collect()}
    assert keys == {3, 5, 6, 7, 9, 11}
