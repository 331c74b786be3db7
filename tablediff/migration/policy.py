"""Reconciliation jobs for the policy tables of the insurance core-system migration.

``policy_src`` holds the legacy policy versions (lower-case column names) and ``policy_tgt``
the migrated copy (upper-case names, a renamed login column, a widened instalment count and
extra load bookkeeping). A policy version is identified by ``(id_policy_version,
id_contract)``. Every job takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame unless its purpose is to write something.

The load tag differs on every row by design and the sales channel uses a different label
set on each side, so comparisons leave both out unless a job says otherwise.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff import api
from tablediff.functions.cells import col, distinct_rows, normalize
from tablediff.migration.common import fresh_database, load, renames_for
from tablediff.operators import keyed, peeling, persist, records, reports, setdiff, sketches, tolerance
from tablediff.operators.publish import Publication, row_counts
from tablediff.plans.align import Alignment, align

log = logging.getLogger("tablediff.migration.policy")

LEGACY = "policy_src"
MIGRATED = "policy_tgt"
KEYS = ("id_policy_version", "id_contract")
# load bookkeeping and a channel label set that never matches the legacy one
IGNORED = ("load_tag", "channel_name")
# side labels of the migration reports: 'Fab' marks legacy rows, 'SAS' migrated rows
SIDE_LABELS = ("Fab", "SAS")
# the fleet contract, which holds about a tenth of all policy versions
FLEET_CONTRACT = 700000001
# columns an analyst reviews when comparing single policy records side by side
RECORD_COLUMNS = ("premium", "status", "insured_name", "end_date", "remarks")
# first moment after the migration snapshot was taken
SNAPSHOT_TS = dt.datetime(2025, 10, 1, 0, 0, 0)


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = load(spark, data_dir, LEGACY, MIGRATED)
    return t[LEGACY], t[MIGRATED]


def _aligned(spark: SparkSession, data_dir: str, **kw) -> Alignment:
    left, right = _pair(spark, data_dir)
    kw.setdefault("ignore_columns", IGNORED)
    return align(left, right, **kw)


def _keyed(spark: SparkSession, data_dir: str, **kw) -> tuple[Alignment, DataFrame]:
    al = _aligned(spark, data_dir, keys=KEYS, **kw)
    return al, keyed.pairs(al)


def _weighted(spark: SparkSession, data_dir: str, **kw) -> tuple[Alignment, DataFrame]:
    """Distinct-row pairs with their multiplicity, for jobs that only count pairs."""
    al = _aligned(spark, data_dir, keys=KEYS, **kw)
    return al, keyed.weighted_pairs(al)


# ----------------------------------------------------------------------------- schemas


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy column with its type on each side and whether it is compared."""
    left, right = _pair(spark, data_dir)
    return api.column_drift(left, right, ignore_columns=IGNORED)


def common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both policy tables on their case-insensitive common columns, raw, tagged left/right."""
    al = _aligned(spark, data_dir, ignore_columns=())
    return setdiff.stacked(al, trim=False, labels=("left", "right"), side_column="side")


def side_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both policy tables' aligned, trimmed rows stacked, tagged by their side of origin."""
    al = _aligned(spark, data_dir)
    return setdiff.stacked(al, trim=True, labels=SIDE_LABELS, side_column="src")


# ----------------------------------------------------------------------------- table diffs


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct policy rows present on one side only, sorted by policy version then side.

    Tables are resolved by name; columns left out are logged.
    """
    return table_diff_report(spark, data_dir).rows


def table_diff_report(spark: SparkSession, data_dir: str) -> api.DiffReport:
    """:func:`table_diff` with the row counts of both inputs and of the result."""
    load(spark, data_dir, LEGACY, MIGRATED)
    return api.table_diff_report(
        LEGACY,
        MIGRATED,
        ignore_columns=IGNORED,
        order_columns=["id_policy_version"],
        labels=SIDE_LABELS,
    )


def sparse_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy table diff without moving rows that both tables have; meant for repeated runs with few differences."""
    return peeling.sparse_table_diff(_aligned(spark, data_dir), order_columns=["id_policy_version"], labels=SIDE_LABELS)


# amounts may be a cent apart after rounding
AMOUNT_TOLERANCE = {"premium": 0.01, "sum_insured": 0.01}


def tolerant_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy rows without a counterpart on the other side even if amounts may differ by a cent."""
    al = _aligned(spark, data_dir)
    return tolerance.tolerant_table_diff(al, AMOUNT_TOLERANCE, order_columns=["id_policy_version"], labels=SIDE_LABELS)


def ignore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy table diff ignoring a caller's list given in mixed case, with an unknown name."""
    left, right = _pair(spark, data_dir)
    return api.table_diff(
        left,
        right,
        ignore_columns=["LOAD_TAG", "Channel_Name", "no_such_column", "remarks"],
        order_columns=["id_policy_version"],
        labels=SIDE_LABELS,
    )


def output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy table diff with result columns relabelled to business-facing names."""
    left, right = _pair(spark, data_dir)
    return api.table_diff(
        left,
        right,
        ignore_columns=IGNORED,
        output_names={"id_policy_version": "policy_version_id", "PREMIUM": "premium_amount"},
        order_columns=["policy_version_id"],
        labels=SIDE_LABELS,
    )


def ordered_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy table diff sorted by premium descending, then version, then side."""
    left, right = _pair(spark, data_dir)
    return api.table_diff(
        left,
        right,
        ignore_columns=IGNORED,
        order_columns=["premium desc", "id_policy_version"],
        labels=SIDE_LABELS,
    )


def table_diff_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy table diff after applying the configured column renames on both sides."""
    left, right = _pair(spark, data_dir)
    return api.table_diff(
        left,
        right,
        left_renames=renames_for(spark, data_dir, LEGACY),
        right_renames=renames_for(spark, data_dir, MIGRATED),
        ignore_columns=("load_tag", "sales_channel"),
        order_columns=["id_policy_version"],
        labels=SIDE_LABELS,
    )


def left_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed legacy policy rows with no equal migrated row."""
    return setdiff.one_side_only(_aligned(spark, data_dir), 0)


def right_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed migrated policy rows with no equal legacy row."""
    return setdiff.one_side_only(_aligned(spark, data_dir), 1)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of each policy table, repeats included, in one row."""
    left, right = _pair(spark, data_dir)
    return api.source_row_counts(left, right)


def diff_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the policy table diff; a changed row counts once per side."""
    al = _aligned(spark, data_dir)
    return api.diff_count(setdiff.one_sided(al))


def row_multiplicity_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed policy rows held a different number of times on each side."""
    return setdiff.multiplicity_diff(_aligned(spark, data_dir))


# ----------------------------------------------------------------------------- keyed diffs


def keyed_diff_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy record pair by key, reviewed columns side by side."""
    al, joined = _keyed(spark, data_dir, compare_columns=RECORD_COLUMNS)
    return keyed.wide(al, joined)


def changed_row_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side record pairs restricted to those with a mismatch in a reviewed column."""
    al, joined = _weighted(spark, data_dir, compare_columns=RECORD_COLUMNS)
    return keyed.wide(al, joined.where(keyed.any_diff(al)), weight=keyed.WEIGHT)


def compare_columns_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed side-by-side diff over a caller's list (with a repeat); a missing name raises."""
    al, joined = _keyed(
        spark, data_dir, compare_columns=["STATUS", "premium", "status"], on_missing="raise"
    )
    return keyed.wide(al, joined)


def compare_columns_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed long diff over a caller's list; a name missing on a side is dropped with a warning."""
    al, joined = _keyed(
        spark,
        data_dir,
        compare_columns=["remarks", "MODIFIED_BY_LOGIN", "premium"],
        on_missing="warn",
    )
    return keyed.long(al, joined)


def keyed_diff_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-level diff of the whole policy tables: one row per record pair and column."""
    al, joined = _keyed(spark, data_dir)
    return keyed.long(al, joined)


def keyed_diff_long_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-level keyed policy diff after the configured column renames."""
    al, joined = _keyed(
        spark,
        data_dir,
        left_renames=renames_for(spark, data_dir, LEGACY),
        right_renames=renames_for(spark, data_dir, MIGRATED),
        ignore_columns=("load_tag", "sales_channel"),
    )
    return keyed.long(al, joined)


def keyed_mismatch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the mismatching cells of the keyed policy comparison."""
    al, joined = _weighted(spark, data_dir)
    return keyed.long(al, joined, only_diff=True, weight=keyed.WEIGHT)


def column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAME and DIFF cell counts per compared policy column over all record pairs."""
    al, joined = _weighted(spark, data_dir)
    return keyed.verdict_counts(al, joined, keyed.WEIGHT)


def null_safe_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy column: pairs with both NULL, one NULL, equal and different values."""
    al, joined = _weighted(spark, data_dir)
    return keyed.null_breakdown(al, joined, keyed.WEIGHT)


def trim_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy string cells that differ as stored but match once surrounding spaces go."""
    al, joined = _weighted(spark, data_dir)

    def keep(i: int, p) -> F.Column | None:
        if not p.left.dtype.simpleString().startswith("string"):
            return None
        l, r = F.col(f"_l{i}"), F.col(f"_r{i}")
        return ~l.eqNullSafe(r) & normalize(l, p.left.dtype).eqNullSafe(normalize(r, p.right.dtype))

    return keyed.cells_where(al, joined, keep, comp=False, weight=keyed.WEIGHT)


def key_mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy key: pairs compared, mismatching cells and the mismatching columns."""
    al, joined = _weighted(spark, data_dir)
    return reports.key_mismatch_summary(al, joined, keyed.WEIGHT)


def diff_counts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatching cells per product, start month and column, to see where errors cluster."""
    al, joined = _weighted(spark, data_dir)
    # carry the grouping attributes of the left row and the pair weight alongside each cell
    index = {p.name: i for i, p in enumerate(al.columns)}
    lead = [
        F.trim(F.col(f"_l{index['PRODUCT_CODE']}")).alias("product_code"),
        F.date_format(F.col(f"_l{index['START_DATE']}"), "yyyy-MM").alias("start_month"),
        F.col(keyed.WEIGHT),
    ]
    cells = keyed.long(al, joined, lead=lead, only_diff=True)
    return cells.groupBy("product_code", "start_month", "COL_NM").agg(
        F.sum(keyed.WEIGHT).cast("bigint").alias("diff_cells")
    )


def mismatch_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy column, the first five distinct mismatching records by key and values."""
    al, joined = _weighted(spark, data_dir)
    cells = keyed.long(al, joined, only_diff=True, comp=False).distinct()
    ranked = reports.first_per_group(
        cells, "COL_NM", ["id_policy_version", "id_contract", "VAL_1", "VAL_2"], 5
    )
    return ranked.select(
        "COL_NM", F.col("rn").cast("int").alias("rn"), *KEYS, "VAL_1", "VAL_2"
    )


def top_mismatched_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three policy columns with the most mismatching cells."""
    al, joined = _weighted(spark, data_dir)
    counts = keyed.verdict_counts(al, joined, keyed.WEIGHT).select("COL_NM", "diff_cells")
    top = reports.top_counts(counts, "COL_NM", "diff_cells", 3)
    return top.select(F.col("rn").cast("int").alias("rn"), "COL_NM", "diff_cells")


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row scorecard: input sizes, distinct and one-sided rows, pairs and mismatches."""
    al, joined = _weighted(spark, data_dir)
    return reports.reconciliation_summary(al, joined, keyed.WEIGHT)


def channel_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How legacy sales-channel labels map to the migrated label set, over record pairs.

    The two sides use different label sets by design, so the channel is left out of the
    cell comparisons; this job shows, per legacy label, which migrated labels its records
    received, how often, and which one is the rule, so exceptions stand out.
    """
    left, right = _pair(spark, data_dir)
    al = align(left, right, keys=KEYS, compare_columns=["channel_name"])
    return reports.value_mapping(
        al, keyed.weighted_pairs(al), "channel_name", keyed.WEIGHT, ("channel_1", "channel_2")
    )


def channel_mapping_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record pairs whose migrated channel label is not the rule for their legacy label.

    The rule per legacy label is the migrated label most of its records received (see
    ``channel_label_mapping``); pairs that received another label are listed with the label
    the rule expects, for review of the relabelling.
    """
    left, right = _pair(spark, data_dir)
    al = align(left, right, keys=KEYS, compare_columns=["channel_name"])
    rules = reports.value_mapping(
        al, keyed.weighted_pairs(al), "channel_name", keyed.WEIGHT, ("_rule_1", "expected_channel_2")
    ).where("is_primary").select("_rule_1", "expected_channel_2")
    p = al.columns[0]
    pairs = keyed.weighted_pairs(al).select(
        *keyed.key_columns(al),
        normalize(F.col("_l0"), p.left.dtype).alias("channel_1"),
        normalize(F.col("_r0"), p.right.dtype).alias("channel_2"),
        keyed.WEIGHT,
    )
    out = pairs.join(rules, pairs["channel_1"].eqNullSafe(rules["_rule_1"]), "inner")
    exceptions = out.where(~F.col("channel_2").eqNullSafe(F.col("expected_channel_2"))).drop("_rule_1")
    # copies join once; only the exceptions are repeated
    return keyed.replicate(exceptions)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy keys held by more than one row on either side."""
    left, right = _pair(spark, data_dir)
    on_left = reports.duplicate_keys(left, [_physical(left, k) for k in KEYS], "left")
    on_right = reports.duplicate_keys(right, [_physical(right, k) for k in KEYS], "right")
    return on_left.unionByName(on_right.toDF(*on_left.columns))


def key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy keys present on only one side: records lost or invented by the migration."""
    al = _aligned(spark, data_dir, keys=KEYS)
    return reports.key_presence(al)


def key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy and migrated rows paired on the policy number exactly as stored."""
    left, right = _pair(spark, data_dir)
    l = left.select(
        col("policy_no", left).alias("policy_no"),
        col("id_policy_version", left).alias("id_policy_version_1"),
    )
    r = right.select(
        col("POLICY_NO", right).alias("_rp"),
        col("ID_POLICY_VERSION", right).alias("id_policy_version_2"),
    )
    return l.join(r, F.col("policy_no") == F.col("_rp"), "inner").drop("_rp")


def key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both policy tables of one contract and status, values matched as stored."""
    left, right = _pair(spark, data_dir)
    where = {"ID_CONTRACT": FLEET_CONTRACT, "STATUS": "ACTIVE"}
    out = ["id_policy_version", "id_contract", "status", "premium"]
    frames = []
    for side, df in (("left", left), ("right", right)):
        picked = api.key_filter(df, where)
        frames.append(
            picked.select(
                F.lit(side).alias("side"),
                *[col(_physical(df, n), picked).alias(n) for n in out],
            )
        )
    return frames[0].unionByName(frames[1])


def _physical(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.upper() == name.upper():
            return c
    raise ValueError(f"column {name!r} not found")


def latest_load_keyed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatching cells against only the latest loaded migrated version of each key."""
    left, right = _pair(spark, data_dir)
    k1, k2, ts = "ID_POLICY_VERSION", "ID_CONTRACT", "LOAD_TS"
    keyed_rows = right.where(F.col(k1).isNotNull() & F.col(k2).isNotNull())
    keyed_rows = distinct_rows(keyed_rows, "_copies").drop("_copies")
    # latest load per key as a fixed-size aggregate over the distinct rows, then a semi-join
    # back to them: one scan, and a hot key costs one partial record per task
    latest = keyed_rows.groupBy(k1, k2).agg(F.max(ts).alias(ts))
    kept = keyed_rows.join(latest, [k1, k2, ts], "left_semi")
    al = align(distinct_rows(left, "_copies").drop("_copies"), kept, ignore_columns=IGNORED, keys=KEYS)
    return keyed.long(al, keyed.pairs(al), only_diff=True, comp=False)


def late_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatching cells of legacy versions modified at or after the migration snapshot."""
    left, right = _pair(spark, data_dir)
    late = left.where(F.col("modified_ts") >= F.lit(SNAPSHOT_TS))
    al = align(late, right, ignore_columns=IGNORED, keys=KEYS)
    return keyed.long(al, keyed.weighted_pairs(al), only_diff=True, comp=False, weight=keyed.WEIGHT)


# ----------------------------------------------------------------------------- sketches


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct policy version ids per side and shared, from theta sketches."""
    left, right = _pair(spark, data_dir)
    return sketches.key_overlap(left, right, "id_policy_version", "ID_POLICY_VERSION")


def sampled_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy column, the DIFF share among pairs of a 10% key-based sample."""
    left, right = _pair(spark, data_dir)
    ls = left.where(sketches.key_sample(F.col("id_policy_version"), 0.1))
    rs = right.where(sketches.key_sample(F.col("ID_POLICY_VERSION"), 0.1))
    al = align(ls, rs, ignore_columns=IGNORED, keys=KEYS)
    counts = keyed.verdict_counts(al, keyed.weighted_pairs(al), keyed.WEIGHT)
    total = F.col("diff_cells") + F.col("same_cells")
    return counts.select(
        "COL_NM",
        total.cast("bigint").alias("sampled_pairs"),
        F.when(total > 0, F.col("diff_cells") / total).alias("est_rate"),
    )


def bucket_checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of policy rows held on one side only, found by narrowing differing checksums."""
    al = _aligned(spark, data_dir)
    return sketches.checksum_drilldown(al, list(KEYS))


# ----------------------------------------------------------------------------- persistence


def persist_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each side's raw fleet-contract rows as snapshot tables; report rows written."""
    left, right = _pair(spark, data_dir)
    lsnap, rsnap = api.snapshots(
        left, right, {"id_contract": FLEET_CONTRACT}, ignore_columns=IGNORED
    )
    names = [f"{LEGACY}_src_t1", f"{MIGRATED}_src_t2"]
    persist.save_tables([(names[0], lsnap), (names[1], rsnap)], mode="overwrite")
    return persist.row_counts_of_tables(spark, names)


def _save_keyed_long(spark: SparkSession, data_dir: str, name: str, mode: str) -> DataFrame:
    al, joined = _keyed(spark, data_dir)
    return persist.save_table(keyed.long(al, joined), name, mode)


def persist_diff_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the keyed long policy diff as ``policy_src_diff``, replacing an earlier one."""
    return _save_keyed_long(spark, data_dir, f"{LEGACY}_diff", "overwrite")


def persist_diff_create(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Save the keyed long policy diff as a new table; fail if it already exists.

    Without ``database`` a fresh database is created for the run, so the table is new.
    """
    db = database or fresh_database(spark)
    return _save_keyed_long(spark, data_dir, persist.qualified(f"{LEGACY}_diff", db), "error")


def published_comparison(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save both policy snapshots and their keyed long diff as one set; count its rows as readers see them.

    The diff compares the saved snapshots, so all parts describe the same input rows. ``folder`` holds the published sets,
    by default one in the warehouse; read them with :meth:`tablediff.operators.publish.Publication.parts`.
    """
    left, right = _pair(spark, data_dir)
    al = align(left, right, ignore_columns=IGNORED)
    publication = Publication(spark, folder or persist.table_location(spark, "policy_comparison"))
    stage = publication.stage()
    snapshots = [
        stage.save(part, records.select_columns(df, [getattr(p, part).physical for p in al.columns])) for part, df in (("left", left), ("right", right))
    ]
    saved = align(*snapshots, keys=KEYS)
    stage.save("diff", keyed.long(saved, keyed.pairs(saved)))
    stage.publish()
    return row_counts(publication.parts())


def diff_export_by_column(
    spark: SparkSession, data_dir: str, table: str = "policy_diff_by_column"
) -> DataFrame:
    """Mismatching policy cells saved as a Parquet table with one folder per column name."""
    al, joined = _weighted(spark, data_dir)
    cells = keyed.long(al, joined, only_diff=True, comp=False, weight=keyed.WEIGHT)
    saved = persist.save_partitioned_table(cells, table, ["COL_NM"], mode="overwrite")
    return saved.select(*KEYS, "COL_NM", "VAL_1", "VAL_2")


# ----------------------------------------------------------------------------- records


def _chosen_record(spark: SparkSession, data_dir: str) -> dict[str, object]:
    """The lookup with the smallest check id whose (version, contract) exists on both sides."""
    t = load(spark, data_dir, LEGACY, MIGRATED, "record_checks")
    checks = t["record_checks"]
    lk = t[LEGACY].select(F.col("id_policy_version").alias("v"), F.col("id_contract").alias("c"))
    rk = t[MIGRATED].select(F.col("ID_POLICY_VERSION").alias("v"), F.col("ID_CONTRACT").alias("c"))
    c = checks.select("check_id", F.col("id_policy_version").alias("v"), F.col("id_contract").alias("c"))
    # the requested keys are few: joined to each table first, Spark can send them to its rows
    wanted = c.select("v", "c").distinct()
    both = c
    for side in (lk, rk):
        both = both.join(side.join(wanted, ["v", "c"]).distinct(), ["v", "c"], "left_semi")
    row = both.orderBy("check_id").select("v", "c").first()
    if row is None:
        raise ValueError("no record lookup names a policy version present on both sides")
    return {"ID_POLICY_VERSION": row["v"], "ID_CONTRACT": row["c"]}


def record_diff_wide(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """One analyst-requested policy record side by side; snapshots and diff saved (replace)."""
    left, right = _pair(spark, data_dir)
    where = _chosen_record(spark, data_dir)
    names = tuple(
        persist.qualified(n, database)
        for n in (f"{LEGACY}_src_t1", f"{MIGRATED}_src_t2", f"{LEGACY}_diff")
    )
    saved = api.save_record_diff(
        left, right, where, form="wide", names=names, mode="overwrite",
        compare_columns=RECORD_COLUMNS,
    )
    log.info("record diff %s: %d rows", where, saved.count())
    return saved


def record_diff_long(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """One requested policy record, one row per column, after the configured renames.

    Snapshots and diff are created as new tables; without ``database`` a fresh one is made.
    """
    left, right = _pair(spark, data_dir)
    raw = _chosen_record(spark, data_dir)
    where = {"id_policy_version": raw["ID_POLICY_VERSION"], "id_contract": raw["ID_CONTRACT"]}
    db = database or fresh_database(spark)
    names = tuple(
        persist.qualified(n, db) for n in (f"{LEGACY}_src_t1", f"{MIGRATED}_src_t2", f"{LEGACY}_diff")
    )
    saved = api.save_record_diff(
        left, right, where, form="long", names=names, mode="error",
        left_renames=renames_for(spark, data_dir, LEGACY),
        right_renames=renames_for(spark, data_dir, MIGRATED),
        ignore_columns=("load_tag",),
    )
    log.info("record diff %s: %d rows", where, saved.count())
    return saved


def _lookups(spark: SparkSession, data_dir: str) -> tuple[Alignment, DataFrame]:
    al = _aligned(spark, data_dir, keys=KEYS)
    checks = load(spark, data_dir, "record_checks")["record_checks"]
    joined = records.lookup_pairs(
        al,
        checks,
        request_id="check_id",
        exact={"id_policy_version": "id_policy_version"},
        optional={"id_contract": "id_contract"},
    )
    return al, joined


def record_batch_diff_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analyst lookup answered with a one-row-per-column comparison of its record."""
    al, joined = _lookups(spark, data_dir)
    return keyed.long(al, joined, lead=[F.col("_req").alias("check_id")])


def record_batch_diff_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analyst lookup answered with premium and status side by side."""
    left, right = _pair(spark, data_dir)
    al = align(left, right, keys=KEYS, compare_columns=["premium", "status"])
    checks = load(spark, data_dir, "record_checks")["record_checks"]
    joined = records.lookup_pairs(
        al,
        checks,
        request_id="check_id",
        exact={"id_policy_version": "id_policy_version"},
        optional={"id_contract": "id_contract"},
    )
    return keyed.wide(al, joined, lead=[F.col("_req").alias("check_id")])
