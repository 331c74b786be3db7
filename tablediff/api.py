"""Public entry points: compare two tables given as DataFrames or catalog names.

Every function returns a lazy DataFrame built from Spark's built-in expressions; nothing runs
until the caller triggers an action, and nothing is written unless a ``save_*`` function is
called. Common parameters:

``ignore_columns``  names (any case) left out of the comparison; unknown names are ignored.
``left_renames``, ``right_renames``  ``{original: common}`` applied before matching.
``compare_columns`` restrict (and order) the compared columns of record/keyed forms.
``on_missing``      ``'raise'`` or ``'warn'`` for compare_columns absent on a side.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablediff.operators import keyed, persist, records, reports, setdiff, sketches
from tablediff.plans import align as _align
from tablediff.plans.align import Alignment, report_drift
from tablediff.sources.tables import resolve

log = logging.getLogger(__name__)


def _spark(*tables: DataFrame | str) -> SparkSession:
    for t in tables:
        if isinstance(t, DataFrame):
            return t.sparkSession
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise ValueError("no active SparkSession to resolve table names")
    return spark


def aligned(
    left: DataFrame | str,
    right: DataFrame | str,
    *,
    ignore_columns: Iterable[str] | None = None,
    left_renames: Mapping[str, str] | None = None,
    right_renames: Mapping[str, str] | None = None,
    compare_columns: Sequence[str] | None = None,
    on_missing: str = "raise",
    keys: Sequence[str] | None = None,
) -> Alignment:
    """Resolve both inputs and align their columns (see :func:`tablediff.plans.align.align`)."""
    spark = _spark(left, right)
    return _align.align(
        resolve(spark, left),
        resolve(spark, right),
        ignore_columns=ignore_columns,
        left_renames=left_renames,
        right_renames=right_renames,
        compare_columns=compare_columns,
        on_missing=on_missing,
        keys=keys,
    )


# ----------------------------------------------------------------------------- schemas


def column_drift(
    left: DataFrame | str,
    right: DataFrame | str,
    *,
    ignore_columns: Iterable[str] | None = None,
    left_renames: Mapping[str, str] | None = None,
    right_renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every column of either side: ``col_nm``, ``type_1``, ``type_2``, ``status``.

    Status is ``IGNORED``, ``COMMON``, ``LEFT_ONLY`` or ``RIGHT_ONLY``. Reads schemas only.
    """
    spark = _spark(left, right)
    rows = _align.drift_rows(
        resolve(spark, left),
        resolve(spark, right),
        ignore_columns=ignore_columns,
        left_renames=left_renames,
        right_renames=right_renames,
    )
    return spark.createDataFrame(
        rows, "col_nm string, type_1 string, type_2 string, status string"
    )


def unsupported_columns(left: DataFrame | str, right: DataFrame | str) -> DataFrame:
    """Common columns whose type holds a map or variant: ``col_nm``, ``side``, ``data_type``."""
    spark = _spark(left, right)
    rows = _align.unsupported_rows(resolve(spark, left), resolve(spark, right))
    return spark.createDataFrame(rows, "col_nm string, side string, data_type string")


def type_drift(
    left: DataFrame | str, right: DataFrame | str, *, ignore_columns: Iterable[str] | None = None
) -> DataFrame:
    """Compared columns whose declared types differ: ``col_nm``, ``type_1``, ``type_2``."""
    spark = _spark(left, right)
    rows = _align.type_drift_rows(
        resolve(spark, left), resolve(spark, right), ignore_columns=ignore_columns
    )
    return spark.createDataFrame(rows, "col_nm string, type_1 string, type_2 string")


# ----------------------------------------------------------------------------- set diff


def table_diff(
    left: DataFrame | str,
    right: DataFrame | str,
    *,
    ignore_columns: Iterable[str] | None = None,
    left_renames: Mapping[str, str] | None = None,
    right_renames: Mapping[str, str] | None = None,
    order_columns: Iterable[str | Column] | None = None,
    output_names: Mapping[str, str] | None = None,
    labels: tuple[str, str] = ("left", "right"),
    src_column: str = "src",
    sort: bool = True,
) -> DataFrame:
    """Distinct normalised rows present on one side only, tagged by side and sorted.

    Columns left out on either side are logged. See :func:`setdiff.table_diff`.
    """
    al = aligned(
        left,
        right,
        ignore_columns=ignore_columns,
        left_renames=left_renames,
        right_renames=right_renames,
    )
    report_drift(al)
    return setdiff.table_diff(
        al,
        order_columns=order_columns,
        output_names=output_names,
        labels=labels,
        src_column=src_column,
        sort=sort,
    )


@dataclasses.dataclass
class DiffReport:
    """A table diff with the counts a reconciliation run reports.

    ``rows`` is the lazy diff. ``left_rows``, ``right_rows`` and ``diff_rows`` are Spark
    observations filled in while the caller's first action over ``rows`` runs, so counting
    costs no extra pass over either input. ``counts()`` waits for that action, which must read
    all rows: one that stops early, such as ``show``, leaves ``diff_rows`` too small.
    """

    rows: DataFrame
    alignment: Alignment
    observations: dict[str, Observation]

    def counts(self) -> dict[str, int]:
        return {k: int(o.get["n"]) for k, o in self.observations.items()}


def table_diff_report(
    left: DataFrame | str,
    right: DataFrame | str,
    *,
    ignore_columns: Iterable[str] | None = None,
    left_renames: Mapping[str, str] | None = None,
    right_renames: Mapping[str, str] | None = None,
    order_columns: Iterable[str | Column] | None = None,
    output_names: Mapping[str, str] | None = None,
    labels: tuple[str, str] = ("left", "right"),
    src_column: str = "src",
    sort: bool = True,
) -> DiffReport:
    """:func:`table_diff` plus observed input and result row counts and a drift log."""
    al = aligned(
        left,
        right,
        ignore_columns=ignore_columns,
        left_renames=left_renames,
        right_renames=right_renames,
    )
    report_drift(al)
    obs = {k: Observation(f"tablediff_{k}") for k in ("left_rows", "right_rows", "diff_rows")}
    rows = setdiff.table_diff(
        al,
        order_columns=order_columns,
        output_names=output_names,
        labels=labels,
        src_column=src_column,
        sort=sort,
        observe=(obs["left_rows"], obs["right_rows"]),
    ).observe(obs["diff_rows"], F.count(F.lit(1)).alias("n"))
    return DiffReport(rows=rows, alignment=al, observations=obs)


def left_only(left: DataFrame | str, right: DataFrame | str, **kw) -> DataFrame:
    """Distinct normalised left rows with no equal right row (``left EXCEPT right``)."""
    return setdiff.one_side_only(aligned(left, right, **kw), 0)


def right_only(left: DataFrame | str, right: DataFrame | str, **kw) -> DataFrame:
    """Distinct normalised right rows with no equal left row, under the left side's names."""
    return setdiff.one_side_only(aligned(left, right, **kw), 1)


def union_of_differences(
    left: DataFrame | str,
    right: DataFrame | str,
    *,
    labels: tuple[str, str] = ("left", "right"),
    src_column: str = "src",
    **kw,
) -> DataFrame:
    """Both directions of the set difference, tagged by side, unsorted."""
    return setdiff.table_diff(
        aligned(left, right, **kw), labels=labels, src_column=src_column, sort=False
    )


def side_tag(
    left: DataFrame | str,
    right: DataFrame | str,
    *,
    labels: tuple[str, str] = ("left", "right"),
    src_column: str = "src",
    trim: bool = True,
    **kw,
) -> DataFrame:
    """Every row of both sides, aligned (and trimmed), with a column naming its side."""
    return setdiff.stacked(
        aligned(left, right, **kw), trim=trim, labels=labels, side_column=src_column
    )


def row_multiplicity_diff(left: DataFrame | str, right: DataFrame | str, **kw) -> DataFrame:
    """Distinct normalised rows held a different number of times per side (``cnt_1``, ``cnt_2``)."""
    return setdiff.multiplicity_diff(aligned(left, right, **kw))


def source_row_counts(left: DataFrame | str, right: DataFrame | str) -> DataFrame:
    """One row: ``row_cnt_1`` and ``row_cnt_2``, all rows of each input, repeats included.

    Both counts come from one job over a tagged union; no column is read.
    """
    spark = _spark(left, right)
    lp = resolve(spark, left).select(F.lit(0).alias("_s"))
    rp = resolve(spark, right).select(F.lit(1).alias("_s"))
    return lp.union(rp).agg(
        F.count_if(F.col("_s") == 0).alias("row_cnt_1"),
        F.count_if(F.col("_s") == 1).alias("row_cnt_2"),
    )


def diff_count(result: DataFrame) -> DataFrame:
    """One row: ``diff_count``, the number of rows of a comparison result."""
    return result.agg(F.count(F.lit(1)).alias("diff_count"))


# ----------------------------------------------------------------------------- keyed


def keyed_diff_wide(
    left: DataFrame | str,
    right: DataFrame | str,
    keys: Sequence[str],
    *,
    compare_columns: Sequence[str] | None = None,
    on_missing: str = "raise",
    only_diff: bool = False,
    **kw,
) -> DataFrame:
    """Side-by-side comparison of every record pair sharing a key.

    Output: the left key values, then per compared column ``<left>_t1``, ``<right>_t2`` and
    ``<UPPER>_cmp``. ``only_diff`` keeps pairs with at least one DIFF.
    """
    al = aligned(left, right, keys=keys, compare_columns=compare_columns, on_missing=on_missing, **kw)
    if only_diff:
        # copies join once and only the pairs that stay are repeated
        return keyed.wide(al, keyed.replicate(keyed.weighted_pairs(al).where(keyed.any_diff(al))))
    return keyed.wide(al, keyed.pairs(al))


def keyed_diff_long(
    left: DataFrame | str,
    right: DataFrame | str,
    keys: Sequence[str],
    *,
    compare_columns: Sequence[str] | None = None,
    on_missing: str = "warn",
    only_diff: bool = False,
    **kw,
) -> DataFrame:
    """One row per record pair and compared column: keys, COL_NM, VAL_1, VAL_2, COMP."""
    al = aligned(left, right, keys=keys, compare_columns=compare_columns, on_missing=on_missing, **kw)
    if only_diff:
        return keyed.long(al, keyed.weighted_pairs(al), only_diff=True, weight=keyed.WEIGHT)
    return keyed.long(al, keyed.pairs(al))


def column_mismatch_counts(
    left: DataFrame | str, right: DataFrame | str, keys: Sequence[str], **kw
) -> DataFrame:
    """Per compared column: ``diff_cells`` and ``same_cells`` over all record pairs."""
    al = aligned(left, right, keys=keys, **kw)
    return keyed.verdict_counts(al, keyed.weighted_pairs(al), weight=keyed.WEIGHT)


# ----------------------------------------------------------------------------- records


def key_filter(
    df: DataFrame | str, where: Mapping[str, object], *, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rows of ``df`` matching every ``column = value`` (``None`` means IS NULL).

    Names match ignoring case, as physical names first and then as renamed common names.
    Values are not trimmed.
    """
    records.validate_where(where)
    d = resolve(_spark(df), df)
    fields = _align.side_fields(d, renames, "input")
    return d.where(records.where_condition(d, fields, where, "input"))


def _record_alignment(left, right, where, compare_columns, on_missing, **kw) -> Alignment:
    records.validate_where(where)
    spark = _spark(left, right)
    ld, rd = resolve(spark, left), resolve(spark, right)
    lf = _align.side_fields(ld, kw.get("left_renames"), "left")
    rf = _align.side_fields(rd, kw.get("right_renames"), "right")
    keys = records.record_keys((lf, rf), where)
    return _align.align(
        ld, rd, keys=keys, compare_columns=compare_columns, on_missing=on_missing, **kw
    )


def _record_pairs(al: Alignment, where: Mapping) -> DataFrame:
    lw = records.where_condition(al.left, al.left_fields, where, "left")
    rw = records.where_condition(al.right, al.right_fields, where, "right")
    return keyed.pairs(al, left=al.left.where(lw), right=al.right.where(rw), null_safe=True)


def record_diff_wide(
    left: DataFrame | str,
    right: DataFrame | str,
    where: Mapping[str, object],
    *,
    compare_columns: Sequence[str] | None = None,
    on_missing: str = "raise",
    **kw,
) -> DataFrame:
    """Side-by-side comparison of the record(s) selected by ``where``.

    Each matching left row pairs with each matching right row; a record missing on a side
    gives no rows. ``where`` keys are matched null-safely, so ``None`` selects NULL keys.
    """
    al = _record_alignment(left, right, where, compare_columns, on_missing, **kw)
    return keyed.wide(al, _record_pairs(al, where), lead=[])


def record_diff_long(
    left: DataFrame | str,
    right: DataFrame | str,
    where: Mapping[str, object],
    *,
    compare_columns: Sequence[str] | None = None,
    on_missing: str = "warn",
    **kw,
) -> DataFrame:
    """One row per compared column of the record(s) selected by ``where``."""
    al = _record_alignment(left, right, where, compare_columns, on_missing, **kw)
    return keyed.long(al, _record_pairs(al, where), lead=[])


def snapshots(
    left: DataFrame | str,
    right: DataFrame | str,
    where: Mapping[str, object],
    *,
    compare_columns: Sequence[str] | None = None,
    on_missing: str = "raise",
    **kw,
) -> tuple[DataFrame, DataFrame]:
    """Each side's rows matching ``where``, projected onto keys and compared columns under
    its own names, types and raw values."""
    al = _record_alignment(left, right, where, compare_columns, on_missing, **kw)
    return _snapshots(al, where)


def _snapshots(al: Alignment, where: Mapping) -> tuple[DataFrame, DataFrame]:
    lw = records.where_condition(al.left, al.left_fields, where, "left")
    rw = records.where_condition(al.right, al.right_fields, where, "right")
    lcols = [k.left.physical for k in al.keys if k.name not in al.names]
    lcols += [p.left.physical for p in al.columns]
    rcols = [k.right.physical for k in al.keys if k.name not in al.names]
    rcols += [p.right.physical for p in al.columns]
    return (
        records.select_columns(al.left.where(lw), lcols),
        records.select_columns(al.right.where(rw), rcols),
    )


def save_record_diff(
    left: DataFrame | str,
    right: DataFrame | str,
    where: Mapping[str, object],
    *,
    form: str,
    names: tuple[str, str, str],
    mode: str,
    compare_columns: Sequence[str] | None = None,
    on_missing: str | None = None,
    **kw,
) -> DataFrame:
    """Compare one record and save both snapshots and the diff; return the saved diff.

    ``form`` is ``'wide'`` or ``'long'``; ``names`` are the left snapshot, right snapshot and
    diff table names; ``mode`` is ``'overwrite'`` or ``'error'`` (all three names are checked
    before anything is written).
    """
    if form not in ("wide", "long"):
        raise ValueError("form must be 'wide' or 'long'")
    on_missing = on_missing or ("raise" if form == "wide" else "warn")
    al = _record_alignment(left, right, where, compare_columns, on_missing, **kw)
    joined = _record_pairs(al, where)
    diff = keyed.wide(al, joined, lead=[]) if form == "wide" else keyed.long(al, joined, lead=[])
    lsnap, rsnap = _snapshots(al, where)
    saved = persist.save_tables(
        [(names[0], lsnap), (names[1], rsnap), (names[2], diff)], mode=mode
    )
    return saved[2]


# ----------------------------------------------------------------------------- summaries


def null_breakdown(left: DataFrame | str, right: DataFrame | str, keys: Sequence[str], **kw) -> DataFrame:
    """Per compared column: pairs with both NULL, only one NULL, equal and different values."""
    al = aligned(left, right, keys=keys, **kw)
    return keyed.null_breakdown(al, keyed.weighted_pairs(al), keyed.WEIGHT)


def key_presence(
    left: DataFrame | str,
    right: DataFrame | str,
    keys: Sequence[str],
    labels: tuple[str, str] = ("left", "right"),
    **kw,
) -> DataFrame:
    """Distinct key values found on one side only; keys with a NULL part stay on their side."""
    return reports.key_presence(aligned(left, right, keys=keys, **kw), labels)


def duplicate_keys(df: DataFrame | str, keys: Sequence[str], side: str = "input") -> DataFrame:
    """Key values held by more than one row: ``row_count`` and ``distinct_rows`` per key."""
    d = resolve(_spark(df), df)
    fields = _align.side_fields(d, None, side)
    physical = []
    for k in keys:
        if k.upper() not in fields:
            raise ValueError(f"key column {k!r} is missing")
        physical.append(fields[k.upper()].physical)
    return reports.duplicate_keys(d, physical, side)


def key_mismatch_summary(
    left: DataFrame | str, right: DataFrame | str, keys: Sequence[str], **kw
) -> DataFrame:
    """Per key forming a pair: ``pairs``, ``diff_cells`` and the sorted ``diff_columns``."""
    al = aligned(left, right, keys=keys, **kw)
    return reports.key_mismatch_summary(al, keyed.weighted_pairs(al), keyed.WEIGHT)


def reconciliation_summary(
    left: DataFrame | str, right: DataFrame | str, keys: Sequence[str], **kw
) -> DataFrame:
    """One-row scorecard: sizes, distinct and one-sided rows, pairs and mismatching cells."""
    al = aligned(left, right, keys=keys, **kw)
    return reports.reconciliation_summary(al, keyed.weighted_pairs(al), keyed.WEIGHT)


def value_mapping(
    left: DataFrame | str,
    right: DataFrame | str,
    keys: Sequence[str],
    column: str,
    names: tuple[str, str] = ("value_1", "value_2"),
    **kw,
) -> DataFrame:
    """How one column's values map from left to right over record pairs: ``pairs``,
    ``share`` and ``is_primary`` per (left value, right value)."""
    al = aligned(left, right, keys=keys, compare_columns=[column], **kw)
    return reports.value_mapping(al, keyed.weighted_pairs(al), column, keyed.WEIGHT, names)


# ----------------------------------------------------------------------------- sketches


def same_rows(left: DataFrame | str, right: DataFrame | str, **kw) -> DataFrame:
    """One row: ``same``, whether both tables hold the same normalised rows, repeats counted,
    decided from order-independent hash sums without listing differences."""
    return sketches.multiset_fingerprint(aligned(left, right, **kw))


def key_overlap(
    left: DataFrame | str, right: DataFrame | str, left_key: str, right_key: str | None = None
) -> DataFrame:
    """Estimated distinct keys per side and shared keys, from theta sketches."""
    spark = _spark(left, right)
    return sketches.key_overlap(
        resolve(spark, left), resolve(spark, right), left_key, right_key or left_key
    )


def differing_keys(
    left: DataFrame | str, right: DataFrame | str, keys: Sequence[str], **kw
) -> DataFrame:
    """Key values whose rows differ between the sides (set semantics), found by narrowing
    checksums of key-hash buckets; equals the keys of the table diff's rows."""
    return sketches.checksum_drilldown(aligned(left, right, **kw), list(keys))
