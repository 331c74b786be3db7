"""Reconciliation jobs for the claim-line tables of the insurance core-system migration.

``claim_src`` holds legacy claim lines (lower-case names) and ``claim_tgt`` the migrated copy
(Title_Case names). A claim line is identified by ``(claim_id, line_no)``; ``line_no`` is an
int on the legacy side and a bigint on the migrated one. The migration renamed the loss date
to ``Loss_Dt`` and turned it into a timestamp at midnight. Lines carry nested values: a list
of coverage codes, a claimant struct and an attribute map. Arrays and structs are compared
whole; maps cannot be compared and are always left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff import api
from tablediff.functions.cells import col, render
from tablediff.migration.common import ensure_checkpoints, load
from tablediff.operators import keyed, reports
from tablediff.operators.discovery import pairing_columns
from tablediff.operators.nested import nested_differences
from tablediff.plans.align import Alignment, align, fields_of

LEGACY = "claim_src"
MIGRATED = "claim_tgt"
KEYS = ("claim_id", "line_no")
# the attribute map cannot be compared; the migration timestamp exists on one side only
IGNORED = ("attributes", "migrated_ts")
# the migrated loss date under its legacy name
LOSS_DATE_RENAME = {"Loss_Dt": "loss_date"}
# side labels of the migration reports: 'Fab' marks legacy rows, 'SAS' migrated rows
SIDE_LABELS = ("Fab", "SAS")


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = load(spark, data_dir, LEGACY, MIGRATED)
    return t[LEGACY], t[MIGRATED]


def _keyed(
    spark: SparkSession, data_dir: str, rename: bool = False, **kw
) -> tuple[Alignment, DataFrame]:
    left, right = _pair(spark, data_dir)
    kw.setdefault("ignore_columns", IGNORED)
    al = align(
        left, right, keys=KEYS, right_renames=LOSS_DATE_RENAME if rename else None, **kw
    )
    return al, keyed.pairs(al)


def _line_no_bigint(df: DataFrame) -> DataFrame:
    return df.withColumn("line_no", F.col("line_no").cast("bigint"))


def unsupported_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common claim columns whose type cannot be tested for equality (maps, variants)."""
    left, right = _pair(spark, data_dir)
    return api.unsupported_columns(left, right)


def catalog_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-line table diff with both tables resolved by name through the catalog.

    Comparing the attribute map would fail with an error naming it, so it is ignored with
    the migration timestamp. Columns left out are logged.
    """
    return catalog_table_diff_report(spark, data_dir).rows


def catalog_table_diff_report(spark: SparkSession, data_dir: str) -> api.DiffReport:
    """:func:`catalog_table_diff` with the row counts of both inputs and of the result."""
    load(spark, data_dir, LEGACY, MIGRATED)
    return api.table_diff_report(
        LEGACY,
        MIGRATED,
        ignore_columns=IGNORED,
        order_columns=["claim_id", "line_no"],
        labels=SIDE_LABELS,
    )


def union_of_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both directions of the claim-line set difference, tagged by side, unsorted."""
    left, right = _pair(spark, data_dir)
    return api.union_of_differences(left, right, ignore_columns=IGNORED, labels=SIDE_LABELS)


def side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim line pairs by key, every comparable column side by side, nested values whole."""
    al, joined = _keyed(spark, data_dir)
    return keyed.wide(al, joined)


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per claim line pair and column, nested values rendered as text."""
    al, joined = _keyed(spark, data_dir)
    return keyed.long(al, joined)


def renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy loss date against the renamed, retyped migrated one, per claim line pair."""
    al, joined = _keyed(spark, data_dir, rename=True, compare_columns=["loss_date"])
    return _line_no_bigint(keyed.long(al, joined))


def render_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim cells judged SAME although their text renderings differ."""
    al, _ = _keyed(spark, data_dir, rename=True)
    joined = keyed.weighted_pairs(al)

    def keep(i: int, p) -> F.Column:
        l, r = F.col(f"_l{i}"), F.col(f"_r{i}")
        return (
            keyed.cell_same(al, i)
            & l.isNotNull()
            & r.isNotNull()
            & (render(l) != render(r))
        )

    return keyed.cells_where(al, joined, keep, comp=False, weight=keyed.WEIGHT)


def claim_mismatch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatching claim cells, the renamed loss date matched, nested values compared whole."""
    al, _ = _keyed(spark, data_dir, rename=True)
    return keyed.long(al, keyed.weighted_pairs(al), only_diff=True, comp=False, weight=keyed.WEIGHT)


def key_filter_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both claim tables filtered on a claim id and a loss date given by common names.

    The claim is the smallest legacy claim id and the date that of its first line; on the
    migrated side the date is matched against the renamed timestamp at midnight.
    """
    left, right = _pair(spark, data_dir)
    k = left.agg(F.min("claim_id")).first()[0]
    d = left.where((F.col("claim_id") == k) & (F.col("line_no") == 1)).agg(
        F.min("loss_date")
    ).first()[0]
    where = {"LOSS_DATE": d, "Claim_ID": k}
    frames = []
    for side, df, renames in (("left", left, None), ("right", right, LOSS_DATE_RENAME)):
        picked = api.key_filter(df, where, renames=renames)
        fields = fields_of(df, renames)
        frames.append(
            picked.select(
                F.lit(side).alias("side"),
                col(fields["CLAIM_ID"].physical, picked).alias("claim_id"),
                col(fields["LINE_NO"].physical, picked).cast("bigint").alias("line_no"),
            )
        )
    return frames[0].unionByName(frames[1])


def key_join_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines paired on claim id, line number and the renamed loss date."""
    left, right = _pair(spark, data_dir)
    al = align(
        left,
        right,
        keys=("claim_id", "line_no", "loss_date"),
        right_renames=LOSS_DATE_RENAME,
        compare_columns=["loss_date"],
    )
    joined = keyed.pairs(al)
    return joined.select(
        F.col("_k0").alias("claim_id"),
        F.col("_k1").cast("bigint").alias("line_no"),
        F.col("_k2").alias("loss_date"),
        F.col("_rk2").alias("loss_ts"),
    )


def claim_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row scorecard of the claim-line migration, the renamed loss date matched:
    input sizes, distinct and one-sided lines, matched line pairs and mismatching cells."""
    al, _ = _keyed(spark, data_dir, rename=True)
    return reports.reconciliation_summary(al, keyed.weighted_pairs(al), keyed.WEIGHT)


def claim_key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines (claim id, line number) present on only one side: lines lost or invented
    by the migration. A key with a NULL part stays on its own side."""
    left, right = _pair(spark, data_dir)
    al = align(left, right, ignore_columns=IGNORED, keys=KEYS)
    return _line_no_bigint(reports.key_presence(al))


def claim_column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAME and DIFF cells per compared claim column over all matched line pairs, the
    renamed loss date included and nested values compared whole."""
    al, _ = _keyed(spark, data_dir, rename=True)
    return keyed.verdict_counts(al, keyed.weighted_pairs(al), keyed.WEIGHT)


def claim_nested_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed inside the nested values of each claim line: claimant field, attribute or coverage code."""
    left, right = _pair(spark, data_dir)
    return nested_differences(left, right, KEYS, ("claimant", "coverage_codes", "attributes"))


def join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sets of up to three columns by which at least 95% of the claim lines find exactly one partner."""
    left, right = _pair(spark, data_dir)
    ensure_checkpoints(spark)
    return pairing_columns(align(left, right, ignore_columns=IGNORED), max_columns=3, least_share=0.95)
