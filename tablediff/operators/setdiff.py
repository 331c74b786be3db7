"""Whole-table set comparison: rows present on one side only, and row multiplicities.

The classic formulation is two ``EXCEPT`` queries glued with ``UNION ALL``: four scans and an
anti-join plus a distinct per direction. Here both sides are projected once onto the aligned,
normalised columns, tagged with a side number and unioned; a single ``groupBy`` over the whole
row then tells, per distinct row, which sides hold it. That is one scan per input and one
shuffle, with map-side partial aggregation collapsing repeated rows before they travel (a row
repeated a billion times costs one record per map task). Grouping keys get Spark's float
normalisation, so NaN groups with NaN and -0.0 with 0.0.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablediff.functions.cells import quote
from tablediff.plans.align import Alignment

SIDE = "_side"


def internal_names(al: Alignment) -> list[str]:
    return [f"_c{i}" for i in range(len(al.columns))]


def tagged_union(
    al: Alignment, trim: bool = True, observe: tuple[Observation, Observation] | None = None
) -> DataFrame:
    """Both sides projected onto positional names ``_c0..``, with ``_side`` 0 (left) or 1.

    ``observe`` attaches a row-count observation to each projected side, so input sizes are
    counted while the rows stream past, without a pass of their own.
    """
    names = internal_names(al)
    lp = al.left.select(
        F.lit(0).alias(SIDE), *[c.alias(n) for c, n in zip(al.left_cols(trim), names)]
    )
    rp = al.right.select(
        F.lit(1).alias(SIDE), *[c.alias(n) for c, n in zip(al.right_cols(trim), names)]
    )
    if observe:
        count = F.count(F.lit(1)).alias("n")
        lp, rp = lp.observe(observe[0], count), rp.observe(observe[1], count)
    return lp.union(rp)


def _public(al: Alignment, df: DataFrame, lead: list[Column] | None = None) -> DataFrame:
    cols = list(lead or [])
    cols += [F.col(n).alias(p.out) for n, p in zip(internal_names(al), al.columns)]
    return df.select(*cols)


def side_groups(al: Alignment, observe: tuple[Observation, Observation] | None = None) -> DataFrame:
    """One row per distinct normalised row: the columns plus ``_lo`` and ``_hi``, the smallest
    and largest side number holding it. ``_lo == _hi`` means the row is on one side only."""
    u = tagged_union(al, trim=True, observe=observe)
    return u.groupBy(*internal_names(al)).agg(
        F.min(SIDE).alias("_lo"), F.max(SIDE).alias("_hi")
    )


def one_sided(al: Alignment, observe: tuple[Observation, Observation] | None = None) -> DataFrame:
    """Distinct normalised rows held by one side only, with ``_side`` naming that side."""
    g = side_groups(al, observe)
    return g.where(F.col("_lo") == F.col("_hi")).withColumnRenamed("_lo", SIDE).drop("_hi")


def _check_src(al: Alignment, src_column: str, output_names: Mapping[str, str] | None) -> None:
    outs = [_relabel(p.out, output_names) for p in al.columns]
    if src_column.upper() in (o.upper() for o in outs):
        raise ValueError(f"compared column collides with the side column {src_column!r}")


def _relabel(name: str, output_names: Mapping[str, str] | None) -> str:
    if not output_names:
        return name
    if name in output_names:
        return output_names[name]
    return output_names.get(name.upper(), name)


_SORT = re.compile(r"\s*(?P<what>.*?)(\s+(?P<way>asc|desc))?(\s+nulls\s+(?P<nulls>first|last))?\s*", re.I | re.S)


def sort_expression(entry: str) -> str:
    """``entry`` without its direction and place of NULLs."""
    return _SORT.fullmatch(entry)["what"]


def sort_columns(order_columns: Iterable[str | Column] | None) -> list[Column]:
    """Sort expressions as in SQL's ``ORDER BY``, or ``Column`` objects passed through.

    Text is a SQL expression, such as ``upper(status)`` or a column name, optionally followed by
    ``asc``/``desc`` and ``nulls first``/``nulls last``. Anything else after it is a parse error.
    """
    out: list[Column] = []
    for entry in order_columns or ():
        if isinstance(entry, Column):
            out.append(entry)
            continue
        found = _SORT.fullmatch(entry)
        if not found["what"]:
            continue
        # in parentheses a stray word can't pass for an alias
        c = F.expr(f"({found['what']}\n)")
        last = (found["nulls"] or "").lower() == "last"
        if (found["way"] or "").lower() == "desc":
            c = c.desc_nulls_first() if found["nulls"] and not last else c.desc_nulls_last()
        else:
            c = c.asc_nulls_last() if last else c.asc_nulls_first()
        out.append(c)
    return out


def table_diff(
    al: Alignment,
    *,
    order_columns: Iterable[str | Column] | None = None,
    output_names: Mapping[str, str] | None = None,
    labels: tuple[str, str] = ("left", "right"),
    src_column: str = "src",
    sort: bool = True,
    observe: tuple[Observation, Observation] | None = None,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Distinct normalised rows found on one side only, tagged by side.

    A changed row appears twice, once per side; repeats count once (set semantics). Output:
    ``src_column`` with ``labels[0]`` for left rows and ``labels[1]`` for right rows, then the
    compared columns under the left side's names, relabelled by ``output_names`` (looked up as
    spelled, then upper-cased). With ``sort``, rows are ordered by ``order_columns`` (names of
    output columns, e.g. ``"premium desc"``) and then by side, left first. ``rows`` are shown instead of all
    of :func:`one_sided`.
    """
    _check_src(al, src_column, output_names)
    rows = one_sided(al, observe) if rows is None else rows
    tag = F.when(F.col(SIDE) == 0, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    out = _public(al, rows, [tag.alias(src_column)])
    if output_names:
        out = out.select(
            F.col(quote(src_column)),
            *[F.col(quote(p.out)).alias(_relabel(p.out, output_names)) for p in al.columns],
        )
    if sort:
        src = F.col(quote(src_column))
        # left rows sort first; a plain column sort when the labels already order that way
        side_key = src.asc() if labels[0] <= labels[1] else F.when(src == labels[0], 0).otherwise(1)
        out = out.orderBy(*sort_columns(order_columns), side_key)
    return out


def one_side_only(al: Alignment, side: int) -> DataFrame:
    """Distinct normalised rows of one side (0 left, 1 right) with no equal row on the other."""
    rows = one_sided(al).where(F.col(SIDE) == side)
    return _public(al, rows)


def stacked(al: Alignment, *, trim: bool, labels: tuple[str, str], side_column: str) -> DataFrame:
    """Every row of both sides, aligned and tagged; nothing is compared or removed."""
    u = tagged_union(al, trim=trim)
    tag = F.when(F.col(SIDE) == 0, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return _public(al, u, [tag.alias(side_column)])


def multiplicity_diff(al: Alignment) -> DataFrame:
    """Distinct normalised rows held a different number of times on each side.

    Columns: the compared columns, ``cnt_1`` (times on the left, 0 if absent) and ``cnt_2``.
    """
    u = tagged_union(al, trim=True)
    g = u.groupBy(*internal_names(al)).agg(
        F.count_if(F.col(SIDE) == 0).alias("cnt_1"), F.count_if(F.col(SIDE) == 1).alias("cnt_2")
    )
    g = g.where(F.col("cnt_1") != F.col("cnt_2"))
    return g.select(
        *[F.col(n).alias(p.out) for n, p in zip(internal_names(al), al.columns)], "cnt_1", "cnt_2"
    )


def set_counts(al: Alignment) -> DataFrame:
    """One row: input sizes, distinct normalised rows per side, and one-sided rows per side."""
    u = tagged_union(al, trim=True)
    g = u.groupBy(*internal_names(al)).agg(
        F.count_if(F.col(SIDE) == 0).alias("n1"), F.count_if(F.col(SIDE) == 1).alias("n2")
    )
    return g.agg(
        F.coalesce(F.sum("n1"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("n2"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.count_if(F.col("n1") > 0).alias("left_distinct"),
        F.count_if(F.col("n2") > 0).alias("right_distinct"),
        F.count_if((F.col("n1") > 0) & (F.col("n2") == 0)).alias("left_only"),
        F.count_if((F.col("n2") > 0) & (F.col("n1") == 0)).alias("right_only"),
    )
