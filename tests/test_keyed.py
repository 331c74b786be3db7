"""Keyed and single-record comparisons on the edge-case pair."""

from __future__ import annotations

import datetime as dt
import warnings
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import tablediff as td
from pairs import edge_pair


def test_keyed_wide_pairs_and_verdicts(spark):
    left, right = edge_pair(spark)
    wide = td.keyed_diff_wide(left, right, ["id"])
    assert wide.columns[:4] == ["id", "amount_t1", "AMOUNT_t2", "AMOUNT_cmp"]
    rows = wide.collect()
    # ids 1-5, 8 (twice: duplicates multiply), 9, 10, 11; NULL and one-sided keys give nothing
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4, 5, 8, 8, 9, 10, 11]
    by_id = {r["id"]: r for r in rows}
    assert by_id[2]["NAME_cmp"] == "SAME" and by_id[2]["NAME_t2"] == " Bo "
    assert by_id[3]["AMOUNT_cmp"] == "DIFF"
    assert by_id[4]["NAME_cmp"] == "SAME"
    assert by_id[5]["NAME_cmp"] == "DIFF"
    assert by_id[9]["NAME_cmp"] == "DIFF"
    assert by_id[11]["NAME_cmp"] == "DIFF"


def test_keyed_long_counts(spark):
    left, right = edge_pair(spark)
    long = td.keyed_diff_long(left, right, ["id"])
    assert long.columns == ["id", "COL_NM", "VAL_1", "VAL_2", "COMP"]
    assert long.count() == 30
    assert long.where("COMP = 'DIFF'").count() == 4
    renamed = td.keyed_diff_long(left, right, ["id"], right_renames={"TOWN": "city"})
    assert renamed.count() == 40
    assert renamed.where("COMP = 'DIFF'").count() == 5


def test_long_values_are_raw_text(spark):
    left, right = edge_pair(spark)
    rows = td.keyed_diff_long(left, right, ["id"]).where("id = 2 AND COL_NM = 'NAME'").collect()
    assert (rows[0]["VAL_1"], rows[0]["VAL_2"], rows[0]["COMP"]) == ("Bo", " Bo ", "SAME")
    amount = td.keyed_diff_long(left, right, ["id"]).where("id = 3 AND COL_NM = 'AMOUNT'").first()
    assert (amount["VAL_1"], amount["VAL_2"]) == ("30.00", "31.00")


def test_only_diff_matches_filter(spark):
    left, right = edge_pair(spark)
    full = td.keyed_diff_long(left, right, ["id"]).where("COMP = 'DIFF'")
    only = td.keyed_diff_long(left, right, ["id"], only_diff=True)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, only.collect()))


def test_wide_and_long_verdicts_agree(spark):
    left, right = edge_pair(spark)
    wide = td.keyed_diff_wide(left, right, ["id"]).collect()
    long = td.keyed_diff_long(left, right, ["id"]).collect()
    from_wide = sorted(
        (r["id"], c, r[f"{c}_cmp"]) for r in wide for c in ("AMOUNT", "ID", "NAME")
    )
    assert from_wide == sorted((r["id"], r["COL_NM"], r["COMP"]) for r in long)


def test_compare_columns_strict_and_lenient(spark):
    left, right = edge_pair(spark)
    wide = td.keyed_diff_wide(left, right, ["id"], compare_columns=["NAME", "amount", "name"])
    assert wide.columns == [
        "id", "name_t1", "NAME_t2", "NAME_cmp", "amount_t1", "AMOUNT_t2", "AMOUNT_cmp"
    ]
    with pytest.raises(ValueError, match="CITY"):
        td.keyed_diff_wide(left, right, ["id"], compare_columns=["city"], ignore_columns=["city"])
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        long = td.keyed_diff_long(left, right, ["id"], compare_columns=["city", "name"])
    assert any("CITY" in str(w.message) for w in caught)
    assert {r["COL_NM"] for r in long.collect()} == {"NAME"}


def test_ignored_key_still_joins(spark):
    left, right = edge_pair(spark)
    long = td.keyed_diff_long(left, right, ["id"], ignore_columns=["id"])
    assert {r["COL_NM"] for r in long.collect()} == {"AMOUNT", "NAME"}
    assert long.select("id").distinct().count() == 9


def test_missing_key_raises(spark):
    left, right = edge_pair(spark)
    with pytest.raises(ValueError, match="key column"):
        td.keyed_diff_long(left, right, ["city"])


def test_rename_collision_raises(spark):
    left, right = edge_pair(spark)
    with pytest.raises(ValueError, match="both map"):
        td.keyed_diff_long(left, right, ["id"], right_renames={"TOWN": "name"})


def test_date_equals_midnight_timestamp(spark):
    left = spark.createDataFrame([(1, dt.date(2024, 1, 2))], "k int, d date")
    right = spark.createDataFrame([(1, dt.datetime(2024, 1, 2))], "k int, D timestamp_ntz")
    row = td.keyed_diff_long(left, right, ["k"], compare_columns=["d"]).first()
    assert row["COMP"] == "SAME"
    assert (row["VAL_1"], row["VAL_2"]) == ("2024-01-02", "2024-01-02 00:00:00")


def test_char_padding_never_changes_a_verdict(spark):
    left = spark.createDataFrame([(1, "ab")], "k int, c string")
    right = spark.createDataFrame([(1, "ab      ")], "k int, c string")
    assert td.keyed_diff_long(left, right, ["k"], compare_columns=["c"]).first()["COMP"] == "SAME"


def test_record_diff_selects_one_record(spark):
    left, right = edge_pair(spark)
    wide = td.record_diff_wide(left, right, {"ID": 3})
    rows = wide.collect()
    assert len(rows) == 1 and rows[0]["AMOUNT_cmp"] == "DIFF"
    assert "id" not in wide.columns[:1]
    assert td.record_diff_wide(left, right, {"id": 6}).count() == 0  # missing on the right
    long = td.record_diff_long(left, right, {"id": 8})
    assert long.count() == 6  # two pairs x three columns


def test_record_diff_none_key_selects_null_keys(spark):
    left, right = edge_pair(spark)
    rows = td.record_diff_long(left, right, {"id": None}).collect()
    assert len(rows) == 3 and {r["COMP"] for r in rows} == {"SAME"}


def test_record_values_are_literals_not_sql(spark):
    left = spark.createDataFrame([(1, "O'Brien\\x", dt.date(2025, 1, 31))], "k int, n string, d date")
    right = spark.createDataFrame([(1, "O'Brien\\x", dt.date(2025, 1, 31))], "k int, n string, d date")
    where = {"n": "O'Brien\\x", "d": dt.date(2025, 1, 31)}
    assert td.record_diff_long(left, right, where).count() == 3


def test_empty_where_and_renamed_away_key_raise(spark):
    left, right = edge_pair(spark)
    with pytest.raises(ValueError, match="non-empty"):
        td.record_diff_wide(left, right, {})
    with pytest.raises(ValueError, match="renamed"):
        td.record_diff_long(left, right, {"TOWN": "Rome"}, right_renames={"TOWN": "city"})


def test_key_filter_resolves_physical_then_common(spark):
    _, right = edge_pair(spark)
    rows = td.key_filter(right, {"city": "Rome"}, renames={"TOWN": "city"}).collect()
    assert [r["ID"] for r in rows] == [10]
    assert td.key_filter(right, {"name": "Bo"}).count() == 0  # values are not trimmed


def test_snapshots_keep_raw_values_and_keys(spark):
    left, right = edge_pair(spark)
    ls, rs = td.snapshots(left, right, {"id": 2}, compare_columns=["name"])
    assert ls.columns == ["id", "name"] and rs.columns == ["ID", "NAME"]
    assert rs.first()["NAME"] == " Bo "


def test_save_record_diff_modes(spark):
    left, right = edge_pair(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS record_tests")
    names = ("record_tests.l_t1", "record_tests.r_t2", "record_tests.d")
    first = td.save_record_diff(left, right, {"id": 3}, form="wide", names=names, mode="overwrite")
    assert first.count() == 1
    again = td.save_record_diff(left, right, {"id": 3}, form="wide", names=names, mode="overwrite")
    assert again.count() == 1  # replaced, not appended
    with pytest.raises(ValueError, match="already exists"):
        td.save_record_diff(left, right, {"id": 3}, form="long", names=names, mode="error")
    assert spark.table("record_tests.d").count() == 1  # left unchanged


def test_column_mismatch_counts_sum_to_pairs(spark):
    left, right = edge_pair(spark)
    counts = {r["COL_NM"]: (r["diff_cells"], r["same_cells"]) for r in
              td.column_mismatch_counts(left, right, ["id"]).collect()}
    assert counts == {"AMOUNT": (1, 9), "ID": (0, 10), "NAME": (3, 7)}


def test_decimal_literal_keys(spark):
    left = spark.createDataFrame([(Decimal("1.50"), "a")], "k decimal(5,2), v string")
    right = spark.createDataFrame([(Decimal("1.5"), "b")], "k decimal(4,1), v string")
    assert td.keyed_diff_long(left, right, ["k"]).where(F.col("COMP") == "DIFF").count() == 1


def test_mixed_types_follow_spark_coercion(spark):
    left = spark.createDataFrame([(1, "01"), (2, "2")], "k int, v string")
    right = spark.createDataFrame([(1, 1), (2, 3)], "k int, v int")
    rows = {r["k"]: r["COMP"] for r in td.keyed_diff_long(left, right, ["k"], compare_columns=["v"]).collect()}
    assert rows == {1: "SAME", 2: "DIFF"}
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        bad = spark.createDataFrame([(1, "x")], "k int, v string")
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            td.keyed_diff_long(bad, right, ["k"], compare_columns=["v"]).collect()


def test_char_columns_are_trimmed(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS char_tests")
    spark.sql("DROP TABLE IF EXISTS char_tests.fixed")
    spark.sql("CREATE TABLE char_tests.fixed (k INT, c CHAR(8)) USING parquet")
    spark.sql("INSERT INTO char_tests.fixed VALUES (1, 'ab')")
    right = spark.createDataFrame([(1, "ab")], "k int, c string")
    row = td.keyed_diff_long("char_tests.fixed", right, ["k"], compare_columns=["c"]).first()
    assert row["COMP"] == "SAME"
    assert td.table_diff("char_tests.fixed", right).count() == 0


def test_comparisons_are_lazy(spark):
    left, right = edge_pair(spark)
    before = {t.name for t in spark.catalog.listTables()}
    td.record_diff_wide(left, right, {"id": 3})
    td.keyed_diff_long(left, right, ["id"])
    assert {t.name for t in spark.catalog.listTables()} == before


def test_weighted_pairs_count_a_hot_group_of_copies_exactly(spark):
    from tablediff.operators import keyed, reports
    from tablediff.plans.align import align

    # one key held by 300 identical copies on each side, plus ordinary keys
    hot_l = [(1, "x", 1.0)] * 300 + [(2, "a", 2.0), (3, "b", 3.0)]
    hot_r = [(1, "x ", 1.5)] * 300 + [(2, "a", 2.0), (3, "c", 3.0)]
    left = spark.createDataFrame(hot_l, "k int, s string, v double")
    right = spark.createDataFrame(hot_r, "k int, s string, v double")
    al = align(left, right, keys=["k"])
    weighted = keyed.weighted_pairs(al)
    assert weighted.count() == 3  # one joined row per key, not 90,000
    counts = {r["COL_NM"]: (r["diff_cells"], r["same_cells"]) for r in
              keyed.verdict_counts(al, weighted, keyed.WEIGHT).collect()}
    brute = {r["COL_NM"]: (r["diff_cells"], r["same_cells"]) for r in
             keyed.verdict_counts(al, keyed.pairs(al)).collect()}
    assert counts == brute == {"K": (0, 90002), "S": (1, 90001), "V": (90000, 2)}
    summary = reports.key_mismatch_summary(al, weighted, keyed.WEIGHT).where("k = 1").first()
    assert (summary["pairs"], summary["diff_cells"], summary["diff_columns"]) == (90000, 90000, ["V"])
    score = reports.reconciliation_summary(al, weighted, keyed.WEIGHT).first()
    assert (score["matched_pairs"], score["pairs_with_diff"], score["diff_cells"]) == (90002, 90001, 90001)


def test_weighted_listing_repeats_only_mismatching_cells(spark):
    from tablediff.operators import keyed
    from tablediff.plans.align import align

    # 300 identical copies of one record on each side; they differ from each other in v only
    left = spark.createDataFrame([(1, "x", 1.0)] * 300 + [(2, "y", 2.0)], "k int, s string, v double")
    right = spark.createDataFrame([(1, "x", 1.5)] * 300 + [(2, "y ", 2.0)], "k int, s string, v double")
    al = align(left, right, keys=["k"])
    weighted = keyed.long(al, keyed.weighted_pairs(al), only_diff=True, weight=keyed.WEIGHT)
    plain = keyed.long(al, keyed.pairs(al), only_diff=True)
    assert weighted.count() == plain.count() == 90_000
    assert sorted(map(tuple, weighted.distinct().collect())) == sorted(map(tuple, plain.distinct().collect()))
    wide = keyed.wide(al, keyed.weighted_pairs(al).where(keyed.any_diff(al)), weight=keyed.WEIGHT)
    assert wide.count() == 90_000
