"""Explaining and correcting differences: causes of text mismatches, bad sort expressions, the repaired copy."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import tablediff as td
from tablediff.migration import corrections, explanations, policy
from tablediff.migration.common import fresh_database


@pytest.mark.parametrize("left,right,cause", [
    ("a", None, None),
    (None, " \t ", "EMPTY"),
    (None, "a", None),
    ("a b", "\ta b ", "SPACE"),
    ("\x1fa", "a", None),  # a control character is no white space
    ("é ", "é", "FORM"),
    ("Straße", "STRASSE", "CASE"),
    ("a", "b", None),
])
def test_text_cause(left, right, cause):
    assert explanations.text_cause(left, right) == cause


@pytest.mark.parametrize("entry", ["premium_gap descending", "no_such_column", "upper(", "", "policy_no END", "policy_no ELSE 5", "policy_no) + (5", "1, 2"])
def test_worklist_names_a_bad_sort_expression(spark, small, entry):
    with pytest.raises(ValueError, match="is not a sort expression") as caught:
        corrections.correction_worklist(spark, small, ["policy_no", entry])
    assert repr(entry) in str(caught.value)


def test_worklist_numbers_rows_in_the_given_order(spark, small, capsys):
    rows = corrections.correction_worklist(spark, small, ["diff_columns desc"]).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["diff_columns"], r["id_policy_version"], r["id_contract"]) for r in rows]
    assert keys == sorted(keys)
    assert f"to correct: {len(rows)} records" in capsys.readouterr().out


def test_repaired_copy_equals_the_legacy_table(spark, small):
    corrections.migration_repair(spark, small)
    repaired = spark.table("policy_tgt_repaired")
    legacy = spark.read.parquet(f"{small}/policy_src.parquet")
    assert td.table_diff(legacy, repaired, ignore_columns=policy.IGNORED).isEmpty()
    assert repaired.groupBy("ID_POLICY_VERSION").count().where(F.col("count") > 1).isEmpty()
    migrated = spark.read.parquet(f"{small}/policy_tgt.parquet")
    assert repaired.schema.names == migrated.schema.names
    filled = ["BATCH_NO", "LOAD_TAG", "LOAD_TS"]
    assert repaired.where(" OR ".join(f"{c} IS NULL" for c in filled)).isEmpty()
    updated = spark.table("policy_tgt_corrections").where("action = 'UPDATE'").select(F.col("id_policy_version").alias("ID_POLICY_VERSION"))
    loads = lambda df: {(r[0], r[1]) for r in df.join(updated, "ID_POLICY_VERSION").groupBy("ID_POLICY_VERSION").agg(F.max("LOAD_TS")).collect()}
    assert loads(repaired) == loads(migrated) and loads(repaired)
    tags = lambda df: {tuple(r) for r in df.join(updated, "ID_POLICY_VERSION").select("ID_POLICY_VERSION", "LOAD_TAG").collect()}
    assert tags(repaired) == tags(legacy)


def test_a_new_table_never_replaces_an_existing_one(spark, small):
    database = fresh_database(spark)
    saved = policy.persist_diff_create(spark, small, database).count()
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        policy.persist_diff_create(spark, small, database)
    assert spark.table(f"{database}.policy_src_diff").count() == saved


def test_copies_join_once_in_label_exceptions(spark, tmp_path):
    # made up for the test: three keys whose label follows the rule, and one whose copies do not
    rows = [(i, 1, "web") for i in range(3)] + [(9, 1, "web")] * 300
    old = spark.createDataFrame(rows, "id_policy_version bigint, id_contract bigint, channel_name string")
    new = old.where("id_policy_version < 9").withColumn("channel_name", F.lit("W")).unionByName(
        spark.createDataFrame([(9, 1, "X")] * 2 + [(0, 1, "W")] * 1000, old.schema))
    old.write.parquet(f"{tmp_path}/policy_src.parquet")
    new.toDF(*[c.upper() for c in new.columns]).write.parquet(f"{tmp_path}/policy_tgt.parquet")
    found = policy.channel_mapping_exceptions(spark, str(tmp_path))
    assert found.groupBy("id_policy_version", "channel_2", "expected_channel_2").count().collect() == [(9, "X", "W", 600)]
