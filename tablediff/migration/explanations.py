"""Explaining the differences of the policy migration: what they cost, why they arose, what changed since.

Like the other jobs, each function takes the Spark session and the folder holding the tables
and returns a lazy DataFrame. Rows of the legacy table with the same version id are copies.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import WHITE_SPACE, distinct_rows, is_string
from tablediff.migration.common import ensure_checkpoints, load
from tablediff.migration.policy import IGNORED, KEYS, LEGACY, MIGRATED, SIDE_LABELS
from tablediff.operators import keyed, transformations
from tablediff.operators.conditions import telling_conditions
from tablediff.operators.history import differing_periods
from tablediff.operators.setdiff import internal_names
from tablediff.plans.align import align

MONEY = "decimal(28,2)"
# totals of both tables, then the parts that make up the gap between them
PREMIUM_PARTS = (
    "legacy_total", "migrated_total", "legacy_repeats", "lost", "no_id", "unknown", "repeats", "changed",
)
# migrated rows loaded from this moment on are the later loads of the progress report
LATER_LOADS = dt.datetime(2025, 11, 1)


def _premiums(product: Column, currency: Column, **parts: Column) -> Column:
    """What one record adds to its product and currency; parts not named, or NULL, add nothing."""
    zero = F.lit(0).cast(MONEY)
    amounts = [F.coalesce(parts.get(p, zero).cast(MONEY), zero).alias(p) for p in PREMIUM_PARTS]
    return F.struct(product.alias("product_code"), currency.alias("currency"), *amounts)


def premium_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap between legacy and migrated premium totals per product and currency, by cause.

    Legacy premiums count negative and migrated ones positive, so that the six parts add up to
    the migrated total minus the legacy total. Rows are summed per version before any join, so
    a version sent very often weighs no more than another.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    columns = lambda *more: [
        F.col("id_policy_version").alias("id"),
        F.trim("product_code").alias("product"),
        F.trim("currency").alias("currency"),
        F.col("premium").alias("premium"),
        F.coalesce("premium", F.lit(0)).alias("amount"),
        *more,
    ]
    legacy = t[LEGACY].select(*columns()).groupBy("id").agg(
        F.first(F.struct("product", "currency", "amount")).alias("old"), F.sum("amount").alias("total")
    )
    migrated = t[MIGRATED].select(*columns(F.col("load_ts").alias("load_ts"))).groupBy("id", "product", "currency").agg(
        F.sum("amount").alias("total"), F.max(F.struct("load_ts", "premium")).alias("last")
    )
    current = migrated.where("id IS NOT NULL").groupBy("id").agg(
        F.max(F.struct("last.load_ts", "last.premium", "product", "currency")).alias("now")
    )
    old, now = F.col("old.amount"), F.coalesce("now.premium", F.lit(0))
    shared = F.col("now").isNotNull()
    of_legacy = _premiums(
        F.col("old.product"), F.col("old.currency"),
        legacy_total=F.col("total"), legacy_repeats=old - F.col("total"),
        lost=F.when(~shared, -old), changed=F.when(shared, -old),
    )
    # all rows of a shared version count as repeats below; its current row is moved to the changes
    of_current = F.when(shared, _premiums(F.col("now.product"), F.col("now.currency"), repeats=-now, changed=now))
    versions = legacy.join(current, "id", "left").select(
        F.inline(F.filter(F.array(of_legacy, of_current), lambda e: e.isNotNull()))
    )
    known = legacy.select("id", F.lit(True).alias("known"))
    total, known_id = F.col("total"), F.col("known").isNotNull()
    arrived = migrated.join(known, "id", "left").select(
        F.inline(F.array(_premiums(
            F.col("product"), F.col("currency"),
            migrated_total=total,
            no_id=F.when(F.col("id").isNull(), total),
            unknown=F.when(F.col("id").isNotNull() & ~known_id, total),
            repeats=F.when(known_id, total),
        )))
    )
    return versions.unionByName(arrived).groupBy("product_code", "currency").agg(
        *[F.sum(p).cast(MONEY).alias(p) for p in PREMIUM_PARTS]
    )


def text_cause(left: str | None, right: str | None) -> str | None:
    """Why two unequal texts differ, if by white space, Unicode form or letter case alone."""
    if right is None:
        return None
    right = right.strip(WHITE_SPACE)
    if left is None:
        return None if right else "EMPTY"
    left = left.strip(WHITE_SPACE)
    if left == right:
        return "SPACE"
    left, right = unicodedata.normalize("NFC", left), unicodedata.normalize("NFC", right)
    if left == right:
        return "FORM"
    return "CASE" if left.upper() == right.upper() else None


@F.pandas_udf(T.StringType())
def _text_causes(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([text_cause(a, b) for a, b in zip(left, right)], dtype=object)


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatching policy cells per column and likely cause, over all record pairs.

    A cell gets the first cause that holds: LOST (no migrated value), EMPTY (blank text for
    NULL), INVENTED (a value for NULL), SPACE, FORM or CASE (texts alike but for white space,
    Unicode form, letter case), PRECISION (a double cut to 32 bits), STALE (the migrated record
    is older than the legacy one), VALUE. Only mismatching texts leave the JVM, to be normalised.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    al = align(t[LEGACY], t[MIGRATED], ignore_columns=IGNORED, keys=KEYS)
    modified = al.names.index("MODIFIED_TS")
    stale = F.col(f"_r{modified}") < F.col(f"_l{modified}")
    cells = []
    for i, p in enumerate(al.columns):
        l, r = F.col(f"_l{i}"), F.col(f"_r{i}")
        cause = F.when(r.isNull(), "LOST").when(l.isNull(), "INVENTED")
        if isinstance(p.common_type, T.DoubleType):
            cause = cause.when(r == l.cast("float").cast("double"), "PRECISION")
        cause = cause.when(stale, "STALE").otherwise("VALUE")
        texts = (l, r) if is_string(p.common_type) else (F.lit(None).cast("string"),) * 2
        cells.append(F.when(~keyed.cell_same(al, i), F.struct(
            F.lit(p.name).alias("COL_NM"), cause.alias("other"), texts[0].alias("left"), texts[1].alias("right")
        )))
    found = keyed.weighted_pairs(al).select(
        keyed.WEIGHT, F.inline(F.filter(F.array(*cells), lambda c: c.isNotNull()))
    )
    causes = found.select("COL_NM", F.coalesce(_text_causes("left", "right"), "other").alias("cause"), keyed.WEIGHT)
    return causes.groupBy("COL_NM", "cause").agg(F.sum(keyed.WEIGHT).cast("bigint").alias("cells"))


def diff_progress(spark: SparkSession, data_dir: str, since: dt.datetime = LATER_LOADS) -> DataFrame:
    """Rows of the policy table diff that the loads from ``since`` on resolved or brought.

    Both comparisons see only the latest load of each version, and every row without an id. The
    policy's own status is compared too, but left out of the result, where ``status`` tells
    RESOLVED from NEW. One grouping over the whole row answers both comparisons.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    al = align(t[LEGACY], t[MIGRATED], ignore_columns=IGNORED)
    names = internal_names(al)
    cells = lambda cols: [c.alias(n) for c, n in zip(cols, names)]
    flags = lambda legacy, before, after: [legacy.alias("legacy"), before.alias("before"), after.alias("after")]
    yes, no, loaded = F.lit(True), F.lit(False), F.col("_loaded")

    rows = al.right.select(
        F.col("ID_POLICY_VERSION").alias("_id"), F.col("LOAD_TS").alias("_loaded"), *cells(al.right_cols(True, True))
    )
    latest = rows.where("_id IS NOT NULL").groupBy("_id").agg(
        F.max(loaded).alias("_last"), F.max(F.when(loaded < F.lit(since), loaded)).alias("_last_before")
    )
    with_id = rows.join(latest, "_id").select(
        *names, *flags(no, F.coalesce(loaded == F.col("_last_before"), no), loaded == F.col("_last"))
    )
    without_id = rows.where("_id IS NULL").select(*names, *flags(no, loaded < F.lit(since), yes))
    legacy = al.left.select(*cells(al.left_cols(True, True)), *flags(yes, no, no))

    found = legacy.union(with_id).union(without_id).groupBy(*names).agg(
        *[F.bool_or(f).alias(f) for f in ("legacy", "before", "after")]
    )
    # a row is a difference while exactly one side has it
    resolved = F.col("legacy") == F.col("after")
    return found.where("before <> after").select(
        F.when(resolved, "RESOLVED").otherwise("NEW").alias("status"),
        F.when(F.col("legacy"), SIDE_LABELS[0]).otherwise(SIDE_LABELS[1]).alias("src"),
        *[F.col(n).alias(p.out) for n, p in zip(names, al.columns) if p.name != "STATUS"],
    )


def contract_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a contract is covered by a policy in one of the tables only.

    Periods become steps up and down, summed per contract and day before they are sorted. A
    contract then has at most one row per calendar day, however many policies it holds.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    steps = None
    for name, left, right in ((LEGACY, 1, 0), (MIGRATED, 0, 1)):
        periods = t[name].where("id_contract IS NOT NULL AND start_date <= end_date")
        side = periods.select(F.col("id_contract").alias("id_contract"), F.inline(F.array(
            F.struct(F.col("start_date").alias("day"), F.lit(left).alias("left"), F.lit(right).alias("right")),
            F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-left).alias("left"), F.lit(-right).alias("right")),
        )))
        steps = side if steps is None else steps.unionByName(side)
    days = steps.groupBy("id_contract", "day").agg(F.sum("left").alias("left"), F.sum("right").alias("right"))
    by_day = Window.partitionBy("id_contract").orderBy("day")
    left, right = F.sum("left").over(by_day) > 0, F.sum("right").over(by_day) > 0
    covered = days.select(
        "id_contract", "day", F.when(left & ~right, "left").when(right & ~left, "right").otherwise("").alias("side")
    )
    turns = covered.withColumn("before", F.lag("side", 1, "").over(by_day)).where("side <> before")
    runs = turns.withColumn("to_date", F.date_sub(F.lead("day").over(by_day), 1)).where("side <> ''")
    return runs.select("side", "id_contract", F.col("day").alias("from_date"), "to_date")


def orphaned_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrated claim lines whose policy the migrated policy table lacks, and why.

    NO_POLICY: the line names none. LOST: the legacy table has the policy, whose contract is
    given. UNKNOWN: neither table has it.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED, "claim_tgt")
    version = F.col("id_policy_version").alias("id_policy_version")
    lines = t["claim_tgt"].select(
        F.col("claim_id").cast("bigint").alias("claim_id"), F.col("line_no").cast("bigint").alias("line_no"), version
    ).distinct()
    policies = t[LEGACY].select(version, "id_contract", F.lit(False).alias("migrated")).union(
        t[MIGRATED].select(version, F.lit(None).cast("bigint"), F.lit(True))
    ).where("id_policy_version IS NOT NULL").groupBy("id_policy_version").agg(
        F.max("id_contract").alias("id_contract"), F.bool_or("migrated").alias("migrated")
    )
    named = lines.where("id_policy_version IS NOT NULL").join(policies, "id_policy_version", "left")
    reason = F.when(F.col("migrated").isNull(), "UNKNOWN").otherwise("LOST")
    lost = named.where("migrated IS NOT TRUE").select(
        "claim_id", "line_no", "id_policy_version", reason.alias("reason"), "id_contract"
    )
    return lost.union(lines.where("id_policy_version IS NULL").select(
        "*", F.lit("NO_POLICY"), F.lit(None).cast("bigint")
    ))


def mismatch_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under which conditions policy columns were migrated wrongly, such as one product in one start year.

    See :func:`tablediff.operators.conditions.telling_conditions` for what counts as one.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    ensure_checkpoints(spark)
    al = align(t[LEGACY], t[MIGRATED], ignore_columns=IGNORED, keys=KEYS)
    left = distinct_rows(keyed.side_projection(al, "left", carry=["channel_name"]), "_nl")
    right = distinct_rows(keyed.side_projection(al, "right", carry=["BATCH_NO"]), "_nr")
    pairs = left.join(right, keyed.key_condition(al)).withColumn(keyed.WEIGHT, F.col("_nl") * F.col("_nr"))
    legacy = lambda name: F.col(f"_l{al.names.index(name.upper())}")
    attributes = {
        **{name: F.trim(legacy(name)) for name in ("product_code", "currency", "status")},
        "channel_name": F.trim("_x_channel_name"),
        **{name: legacy(name) for name in ("installments", "is_renewal")},
        "start_year": F.year(legacy("start_date")),
        "batch_no": F.col("_x_BATCH_NO"),
    }
    mismatches = {name: ~keyed.cell_same(al, i) for i, name in enumerate(al.names)}
    return telling_conditions(pairs, attributes, mismatches, keyed.WEIGHT)


def contract_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a contract had another premium or status after the migration.

    Of the versions that cover a day, the one issued last is in force. Both sides may cut their history at other dates.
    """
    t = load(spark, data_dir, LEGACY, MIGRATED)
    versions = []
    for name, loaded in ((LEGACY, F.lit(None).cast("timestamp_ntz")), (MIGRATED, F.col("LOAD_TS"))):
        order = F.struct(F.col("issue_ts").alias("a"), F.col("id_policy_version").alias("b"), loaded.alias("c"))
        values = F.struct(F.col("premium").alias("premium"), F.trim("status").alias("status"))
        columns = {"id_contract": F.col("id_contract"), "start": F.col("start_date"), "end": F.col("end_date"), "order": order, "values": values}
        versions.append(t[name].select(*[c.alias(n) for n, c in columns.items()]))
    return differing_periods(*versions, "id_contract")


def column_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the migration did to each policy and claim column, and the records where it did something else.

    See :func:`tablediff.operators.transformations.column_transformations`; ``table_name`` names the legacy table.
    """
    ensure_checkpoints(spark)
    found = []
    for legacy, migrated, keys in ((LEGACY, MIGRATED, KEYS), ("claim_src", "claim_tgt", ("claim_id", "line_no"))):
        t = load(spark, data_dir, legacy, migrated)
        found.append(transformations.column_transformations(t[legacy], t[migrated], keys).select(F.lit(legacy).alias("table_name"), "*"))
    return found[0].unionByName(found[1])
