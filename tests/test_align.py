"""Schema alignment and the schema-only reports."""

from __future__ import annotations

import pytest

import tablediff as td
from tablediff.plans.align import align
from pairs import edge_pair


def test_common_columns_sorted_by_upper_name(spark):
    left = spark.createDataFrame([(1, 2, 3)], "issue_ts int, is_renewal int, a int")
    right = spark.createDataFrame([(1, 2, 3)], "IS_RENEWAL int, ISSUE_TS int, A int")
    al = align(left, right)
    assert al.names == ["A", "ISSUE_TS", "IS_RENEWAL"]


def test_unknown_ignores_have_no_effect(spark):
    left, right = edge_pair(spark)
    al = align(left, right, ignore_columns=["NO_SUCH", "Name"])
    assert al.names == ["AMOUNT", "ID"]


def test_widened_common_type(spark):
    left = spark.createDataFrame([(1,)], "n int")
    right = spark.createDataFrame([(1,)], "N bigint")
    assert align(left, right).columns[0].common_type.simpleString() == "bigint"


def test_column_drift_statuses(spark):
    left, right = edge_pair(spark)
    rows = {r["col_nm"]: r for r in td.column_drift(left, right, ignore_columns=["amount"]).collect()}
    assert rows["AMOUNT"]["status"] == "IGNORED"
    assert rows["CITY"]["status"] == "LEFT_ONLY" and rows["CITY"]["type_2"] is None
    assert rows["TOWN"]["status"] == "RIGHT_ONLY"
    assert rows["ID"]["status"] == "COMMON" and rows["ID"]["type_1"] == "bigint"


def test_unsupported_columns_lists_nested_maps(spark):
    schema = "k int, m map<string,string>, s struct<a:array<map<string,int>>>, a array<int>"
    df = spark.createDataFrame([], schema)
    rows = {(r["col_nm"], r["side"]) for r in td.unsupported_columns(df, df).collect()}
    assert rows == {("M", "left"), ("M", "right"), ("S", "left"), ("S", "right")}


def test_type_drift_ignores_nullability_and_field_names(spark):
    left = spark.createDataFrame([], "a int, s struct<x:int,y:string>, t int")
    right = spark.createDataFrame([], "A bigint, S struct<p:int,q:string>, T int")
    rows = [tuple(r) for r in td.type_drift(left, right).collect()]
    assert rows == [("A", "int", "bigint")]


def test_incompatible_types_named(spark):
    left = spark.createDataFrame([], "a array<int>")
    right = spark.createDataFrame([], "A struct<x:int>")
    with pytest.raises(ValueError, match="A"):
        align(left, right)
