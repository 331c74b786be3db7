"""Jobs whose result is an estimate, a schema report or configuration-driven, checked
against brute-force answers over the same tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import tablediff as td
from oracle import duckdb_rows
from tablediff.migration import claims, pairs, policy, policy_sql


def test_column_drift_of_policy_pair(spark, small):
    rows = {r["col_nm"]: r for r in policy.column_drift(spark, small).collect()}
    assert len(rows) == 24
    assert rows["MODIFIED_BY_LOGIN"]["status"] == "LEFT_ONLY"
    assert rows["MODIFIEDBYLOGIN"]["status"] == "RIGHT_ONLY"
    assert (rows["INSTALLMENTS"]["type_1"], rows["INSTALLMENTS"]["type_2"]) == ("int", "bigint")
    assert rows["LOAD_TAG"]["status"] == rows["CHANNEL_NAME"]["status"] == "IGNORED"
    assert rows["PREMIUM"]["type_1"] == "decimal(18,2)"
    assert rows["ISSUE_TS"]["type_1"] == "timestamp_ntz"


def test_unsupported_columns_of_claims(spark, small):
    rows = sorted(tuple(r) for r in claims.unsupported_columns(spark, small).collect())
    assert rows == [("ATTRIBUTES", "left", "map<string,string>"), ("ATTRIBUTES", "right", "map<string,string>")]


def test_claim_diff_rejects_the_map(spark, small):
    left = spark.read.parquet(f"{small}/claim_src.parquet")
    right = spark.read.parquet(f"{small}/claim_tgt.parquet")
    try:
        td.table_diff(left, right, ignore_columns=["migrated_ts"])
    except ValueError as exc:
        assert "ATTRIBUTES" in str(exc)
    else:
        raise AssertionError("a map column was compared")


def test_type_drift_of_configured_pairs(spark, small):
    rows = sorted(tuple(r) for r in pairs.type_drift(spark, small).collect())
    assert rows == [("claim", "LINE_NO", "int", "bigint"), ("policy", "INSTALLMENTS", "int", "bigint")]


def test_approx_key_overlap_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = policy.approx_key_overlap(spark, folder).first()
    _, exact = duckdb_rows(
        """
        SELECT (SELECT count(DISTINCT id_policy_version) FROM policy_src),
               (SELECT count(DISTINCT ID_POLICY_VERSION) FROM policy_tgt),
               (SELECT count(*) FROM (SELECT id_policy_version FROM policy_src
                 INTERSECT SELECT ID_POLICY_VERSION FROM policy_tgt) c
                WHERE id_policy_version IS NOT NULL)""",
        folder,
    )
    for name, value in zip(("left_ids", "right_ids", "common_ids"), exact[0]):
        assert abs(got[name] - value) <= 0.05 * value, name


def test_sampled_mismatch_rate_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    est = {r["COL_NM"]: r for r in policy.sampled_mismatch_rate(spark, folder).collect()}
    _, exact = duckdb_rows(
        f"SELECT COL_NM, avg(CASE WHEN COMP = 'DIFF' THEN 1.0 ELSE 0.0 END) FROM ({policy_sql.POLICY_CELLS}) c GROUP BY COL_NM",
        folder,
    )
    assert len(est) == 17
    for name, r in exact:
        r = float(r)
        s = est[name]["sampled_pairs"]
        assert s > 0
        assert abs(est[name]["est_rate"] - r) <= 4 * math.sqrt(r * (1 - r) / s) + 2 / s, name


def test_sample_keeps_the_same_keys_on_both_sides(spark, small):
    from tablediff.operators.sketches import key_sample

    left = spark.read.parquet(f"{small}/policy_src.parquet").where(key_sample(F.col("id_policy_version"), 0.1))
    right = spark.read.parquet(f"{small}/policy_tgt.parquet").where(key_sample(F.col("ID_POLICY_VERSION"), 0.1))
    lk = {r[0] for r in left.select("id_policy_version").collect()}
    rk = {r[0] for r in right.select("ID_POLICY_VERSION").collect()}
    full_r = {r[0] for r in spark.read.parquet(f"{small}/policy_tgt.parquet").select("ID_POLICY_VERSION").collect()}
    assert lk & full_r <= rk


def test_fingerprints_of_configured_pairs(spark, small):
    got = {r["pair_id"]: r["same"] for r in pairs.table_fingerprint_compare(spark, small).collect()}
    # brute force: multisets of normalised rows compared with counts
    for spec in pairs.pair_specs(spark, small):
        left = spark.read.parquet(f"{small}/{spec['left_table']}.parquet")
        right = spark.read.parquet(f"{small}/{spec['right_table']}.parquet")
        mult = td.row_multiplicity_diff(left, right, ignore_columns=spec["ignore_columns"])
        assert got[spec["pair_id"]] == (mult.count() == 0)
    assert got[3] is True


def test_pair_spec_summary_matches_set_counts(spark, small):
    rows = {r["pair_name"]: r for r in pairs.pair_spec_summary(spark, small).collect()}
    assert rows["policy_self"]["left_only"] == rows["policy_self"]["right_only"] == 0
    _, exact = duckdb_rows(
        f"SELECT sum(CASE WHEN src = 'Fab' THEN 1 ELSE 0 END), sum(CASE WHEN src = 'SAS' THEN 1 ELSE 0 END) FROM ({policy_sql.POLICY_ONE_SIDED_ROWS}) d",
        small,
    )
    assert (rows["policy"]["left_only"], rows["policy"]["right_only"]) == tuple(int(v) for v in exact[0])
    counts = policy.source_row_counts(spark, small).first()
    assert (rows["policy"]["left_rows"], rows["policy"]["right_rows"]) == (counts[0], counts[1])
    for r in rows.values():
        assert spark.table(f"{r['pair_name']}_{r['pair_id']}_diff").count() == r["left_only"] + r["right_only"]


def test_pair_spec_mismatch_cells_match_per_pair_diffs(spark, small):
    got = pairs.pair_spec_mismatch_cells(spark, small)
    assert got.columns == ["pair_name", "key_text", "COL_NM", "VAL_1", "VAL_2"]
    assert got.where("pair_name = 'policy_self'").count() == 0
    policy_cells = got.where("pair_name = 'policy'").drop("pair_name")
    expected = policy.keyed_mismatch_cells(spark, small).select(
        F.concat_ws("|", F.col("id_policy_version").cast("string"), F.col("id_contract").cast("string")).alias("key_text"),
        "COL_NM", "VAL_1", "VAL_2",
    )
    assert sorted(map(tuple, policy_cells.collect())) == sorted(map(tuple, expected.collect()))


def test_rename_suggestions_recover_known_renames(spark, small):
    rows = {(r["pair_name"], r["left_column"], r["right_column"]): r for r in pairs.rename_suggestion(spark, small).collect()}
    assert rows[("policy", "modified_by_login", "MODIFIEDBYLOGIN")]["suggested"] is True
    assert rows[("claim", "loss_date", "Loss_Dt")]["suggested"] is True
    assert not any(r["suggested"] for k, r in rows.items() if k[1] == "legacy_flag")


def test_snapshots_keep_each_sides_names_and_raw_values(spark, small):
    policy.persist_snapshots(spark, small).collect()
    lsnap, rsnap = spark.table("policy_src_src_t1"), spark.table("policy_tgt_src_t2")
    assert len(lsnap.columns) == len(rsnap.columns) == 17
    assert "premium" in lsnap.columns and "PREMIUM" in rsnap.columns
    assert "load_tag" not in lsnap.columns and "CHANNEL_NAME" not in rsnap.columns
    padded = rsnap.where(F.col("POLICY_NO") != F.trim("POLICY_NO")).count()
    raw = spark.read.parquet(f"{small}/policy_tgt.parquet").where(
        (F.col("ID_CONTRACT") == policy.FLEET_CONTRACT) & (F.col("POLICY_NO") != F.trim("POLICY_NO"))
    ).count()
    assert padded == raw


def _folder_with_pairs(spark, small, tmp_path, rows):
    """A data folder with the real policy tables and a made-up pair_spec."""
    folder = str(tmp_path / "data")
    for name in ("policy_src", "policy_tgt", "column_renames"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    schema = spark.read.parquet(f"{small}/pair_spec.parquet").schema
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/pair_spec.parquet")
    return folder


def test_unknown_table_fails_its_pair(spark, small, tmp_path):
    import pytest

    folder = _folder_with_pairs(spark, small, tmp_path, [
        (1, "ghost", "policy_src", "no_such_table", ["id_policy_version"], [], []),
    ])
    with pytest.raises(ValueError, match="no_such_table"):
        pairs.pair_spec_summary(spark, folder)


def test_unknown_key_or_ignored_column_is_named(spark, small, tmp_path):
    import pytest

    folder = _folder_with_pairs(spark, small, tmp_path, [
        (1, "bad_key", "policy_src", "policy_tgt", ["no_such_key"], ["load_tag"], []),
    ])
    with pytest.raises(ValueError, match="NO_SUCH_KEY"):
        pairs.pair_spec_mismatch_cells(spark, folder)
    folder2 = _folder_with_pairs(spark, small, tmp_path / "b", [
        (1, "bad_ignore", "policy_src", "policy_tgt", ["id_policy_version"], ["no_such_col"], []),
    ])
    with pytest.raises(ValueError, match="no_such_col"):
        pairs.pair_spec_mismatch_cells(spark, folder2)
