"""Correcting the policy migration: which rows to replace, what to review first, whose lost ids are whose.

Rows of the legacy table with the same version id are copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablediff.functions.cells import col, same
from tablediff.migration.common import ensure_checkpoints, load
from tablediff.migration.policy import IGNORED, KEYS, LEGACY, MIGRATED
from tablediff.operators import keyed, persist, setdiff
from tablediff.operators.ordering import numbered, valid_order
from tablediff.operators.pairing import one_to_one
from tablediff.plans.align import Alignment, align

# largest premium error first
REVIEW_ORDER = ("premium_gap desc nulls last", "upper(policy_no)", "id_policy_version")


def corrections(al: Alignment) -> DataFrame:
    """One row per record (all rows of a version id) that the migrated table holds wrongly.

    ``action`` is INSERT, UPDATE or DELETE, ``right_rows`` the number of migrated rows to remove;
    the rest is the legacy row as stored, or on DELETE the id alone.
    """
    raw = lambda cols: F.struct(*[c.alias(p.out) for c, p in zip(cols, al.columns)])
    legacy = al.left.select(F.col("id_policy_version").alias("_id"), raw(al.left_cols(False, True)).alias("_old"))
    migrated = al.right.select(F.col("ID_POLICY_VERSION").alias("_id"), raw(al.right_cols(False, True)).alias("_new"))
    legacy = legacy.groupBy("_id").agg(F.first("_old").alias("_old"))
    migrated = migrated.groupBy("_id").agg(F.first("_new").alias("_new"), F.count(F.lit(1)).alias("_rows"))
    old, new, rows = F.col("_old"), F.col("_new"), F.col("_rows")
    equal = reduce(lambda a, b: a & b, [
        same(old.getField(p.out), new.getField(p.out), p.common_type, p.common_type) for p in al.columns
    ])
    action = F.when(rows.isNull(), "INSERT").when(old.isNull(), "DELETE").when((rows > 1) | ~equal, "UPDATE")
    found = legacy.join(migrated, "_id", "full").select("_id", "_old", "_rows", action.alias("action"))
    cells = [
        (F.col("_id") if p.name == "ID_POLICY_VERSION" else old.getField(p.out)).alias(p.out) for p in al.columns
    ]
    return found.where("action IS NOT NULL").select(
        "action", F.coalesce(rows, F.lit(0)).cast("bigint").alias("right_rows"), *cells
    )


def corrected(al: Alignment, fixes: DataFrame) -> DataFrame:
    """The migrated table with ``fixes`` applied.

    An added row takes all columns that the legacy table has from the legacy row, also those left out of the
    comparison. Columns of the migrated table alone keep what the last loaded of the replaced rows had. A row that
    replaces none counts to the last load, and is NULL in the other columns of that kind.
    """
    version = F.col("ID_POLICY_VERSION")
    wrong = fixes.select(F.col("id_policy_version").alias("_wrong"))
    # every row without an id is to be deleted
    kept = al.right.where(version.isNotNull()).join(wrong, version == F.col("_wrong"), "left_anti")
    compared = {p.name: p.out for p in al.columns}
    other = [n for n in al.right_fields if n in al.left_fields and n not in compared]
    own = [n for n in al.right_fields if n not in al.left_fields]
    of = lambda fields, names: F.struct(*[col(fields[n].physical).alias(n) for n in names])
    legacy = al.left.groupBy(F.col("id_policy_version").alias("_id")).agg(F.first(of(al.left_fields, other)).alias("_legacy"))
    loaded = F.struct("LOAD_TS", "BATCH_NO")
    replaced = al.right.groupBy(version.alias("_at")).agg(F.max_by(of(al.right_fields, own), loaded).alias("_own"))
    last = al.right.agg(F.max(loaded).alias("_last"))  # one row
    added = fixes.where("action <> 'DELETE'").join(legacy, F.col("id_policy_version") == F.col("_id"))
    added = added.join(replaced, F.col("id_policy_version") == F.col("_at"), "left").join(F.broadcast(last))

    def value(name: str) -> Column:
        if name in compared:
            return F.col(compared[name])
        if name in other:
            return F.col("_legacy")[name]
        if name in ("LOAD_TS", "BATCH_NO"):
            return F.coalesce(F.col("_own")[name], F.col("_last")[name])
        return F.col("_own")[name]

    return kept.unionByName(added.select(*[value(n).cast(f.dtype).alias(f.physical) for n, f in al.right_fields.items()]))


def migration_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrections that make the migrated policy table hold what the legacy table holds.

    They are saved as ``policy_tgt_corrections``, and a corrected copy of the migrated table as
    ``policy_tgt_repaired``. Raises ``ValueError`` if the copy still differs from the legacy table.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    al = align(t[LEGACY], t[MIGRATED], ignore_columns=IGNORED)
    fixes = persist.save_table(corrections(al), f"{MIGRATED}_corrections")
    repaired = persist.save_table(corrected(al, fixes), f"{MIGRATED}_repaired")
    if not setdiff.one_sided(align(t[LEGACY], repaired, ignore_columns=IGNORED)).isEmpty():
        raise ValueError(f"{MIGRATED}_repaired still differs from {LEGACY}")
    return fixes


def record_reidentification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy records that migrated rows with a missing or unknown id most likely are.

    Candidates share the policy number or the issue time; those that agree in most of the
    compared columns are suggested, all of them if tied. A row without candidates stays, with
    nothing suggested. The rows in question are few, so Spark can send them to the legacy rows.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    al = align(t[LEGACY], t[MIGRATED], ignore_columns=(*IGNORED, "id_policy_version"))
    places = {p.name: i for i, p in enumerate(al.columns)}
    number, issued = places["POLICY_NO"], places["ISSUE_TS"]

    def match_keys(side: str) -> Column:
        text, time = F.col(f"_{side}{number}"), F.col(f"_{side}{issued}").cast("string")
        keys = F.array(F.when(text != "", F.concat(F.lit("no "), text)), F.concat(F.lit("at "), time))
        return F.explode(F.array_compact(keys)).alias("_match")

    legacy = al.left.select(
        F.col("id_policy_version").alias("suggested_id"),
        *[c.alias(f"_l{i}") for i, c in enumerate(al.left_cols(True, True))],
    )
    rows = al.right.select(
        F.col("ID_POLICY_VERSION").alias("migrated_id"),
        F.col("LOAD_TS").alias("load_ts"),
        *[c.alias(f"_r{i}") for i, c in enumerate(al.right_cols(True, True))],
    )
    known = legacy.select(F.col("suggested_id").alias("migrated_id"))
    unknown = rows.where("migrated_id IS NOT NULL").join(known, "migrated_id", "left_anti")
    ensure_checkpoints(spark)
    # kept, since they are joined twice and deriving a digest from computed columns slows planning
    unknown = unknown.unionByName(rows.where("migrated_id IS NULL")).checkpoint()
    unknown = unknown.withColumn("_row", F.sha2(F.to_json(F.struct("*")), 256)).dropDuplicates(["_row"])

    agreeing = sum(F.col(f"_l{i}").eqNullSafe(F.col(f"_r{i}")).cast("bigint") for i in places.values())
    candidates = unknown.select("*", match_keys("r")).join(legacy.select("*", match_keys("l")), "_match").select(
        "_row", "suggested_id", agreeing.alias("agreeing")
    )
    rank = F.rank().over(Window.partitionBy("_row").orderBy(F.desc("agreeing")))
    best = candidates.withColumn("_rank", rank).where("_rank = 1").drop("_rank").distinct()
    migrated = rows.select(F.col("migrated_id").alias("suggested_id"), F.lit(True).alias("_there")).distinct()
    best = best.join(migrated, "suggested_id", "left").withColumn("already_migrated", F.col("_there").isNotNull())
    return unknown.join(best, "_row", "left").select(
        "migrated_id", F.col(f"_r{number}").alias("policy_no"), F.col(f"_r{issued}").alias("issue_ts"), "load_ts",
        "suggested_id", "agreeing", "already_migrated",
    ).distinct()


def record_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy and migrated policy records paired one to one without their version ids.

    Partners share the policy number or the issue time, and all pairs together agree in as many columns as possible.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    ensure_checkpoints(spark)
    al = align(t[LEGACY], t[MIGRATED], ignore_columns=(*IGNORED, "id_policy_version"))
    legacy = {"id_policy_version": F.col("id_policy_version")}
    migrated = {
        "migrated_id": F.col("ID_POLICY_VERSION"), "policy_no": F.trim("POLICY_NO"), "issue_ts": F.col("ISSUE_TS"), "load_ts": F.col("LOAD_TS"),
    }
    return one_to_one(al, ("policy_no", "issue_ts"), legacy, migrated)


def correction_worklist(
    spark: SparkSession, data_dir: str, order_columns: Sequence[str] = REVIEW_ORDER
) -> DataFrame:
    """The mismatching policy records, numbered in the order of SQL sort expressions.

    An entry of ``order_columns`` that is no sort expression over the result's columns raises
    ``ValueError``. The row counts of both tables and of the list are printed.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    al = align(t[LEGACY], t[MIGRATED], ignore_columns=IGNORED, keys=KEYS)
    number, premium = al.names.index("POLICY_NO"), al.names.index("PREMIUM")
    places = range(len(al.columns))
    records = keyed.weighted_pairs(al).groupBy(*keyed.key_columns(al)).agg(
        F.min(F.trim(F.col(f"_l{number}"))).alias("policy_no"),
        F.max(F.abs(F.col(f"_l{premium}") - F.col(f"_r{premium}"))).cast("decimal(19,2)").alias("premium_gap"),
        *[F.bool_or(~keyed.cell_same(al, i)).alias(f"_diff{i}") for i in places],
    )
    differing = sum(F.col(f"_diff{i}").cast("bigint") for i in places)
    work = records.select(*KEYS, "policy_no", differing.alias("diff_columns"), "premium_gap").where("diff_columns > 0")
    ensure_checkpoints(spark)
    # the key last, so that ties keep their places in every run
    rows, count = numbered(work, [*valid_order(work, order_columns), *map(col, KEYS)])
    print(f"{LEGACY}: {t[LEGACY].count()} rows, {MIGRATED}: {t[MIGRATED].count()} rows, to correct: {count} records")
    return rows
