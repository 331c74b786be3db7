"""Comparisons where the right-hand table arrives as a stream and the left one is static.

The alignment is computed once from the static left table and a batch read of the right
table (same schema as the stream); :func:`on_stream` then rebinds it to the stream, so every
projection and verdict is the same expression as in the batch operators.

* :func:`mismatch_stream` pairs each arriving row with the static rows of its key through a
  stream-static inner join and emits its DIFF cells; no state is kept, so rows may arrive
  in any order and arbitrarily late.
* :func:`normalised_rows` projects arriving rows onto the aligned, normalised columns, ready
  to be appended to a sink and compared as a set later.
* :func:`one_sided_against` compares the static side with everything that has arrived.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.operators import keyed, setdiff
from tablediff.plans.align import Alignment


def on_stream(al: Alignment, stream: DataFrame) -> Alignment:
    """The alignment with its right side replaced by ``stream`` (same columns)."""
    return dataclasses.replace(al, right=stream)


def mismatch_stream(
    al: Alignment,
    stream: DataFrame,
    carry: Sequence[str] = (),
    lead: list[Column] | None = None,
    left_rows: DataFrame | None = None,
) -> DataFrame:
    """DIFF cells of arriving rows against the static left rows of the same key.

    ``carry`` names stream columns kept as ``_x_<name>`` for ``lead`` expressions (by
    default the left key values). ``left_rows`` is the static side collapsed to distinct
    rows with multiplicities (``keyed.collapsed_left``, ideally materialised once); each
    arriving row then joins one row per distinct left row, and only its DIFF cells are
    repeated for the left copies. Output: lead columns, ``COL_NM``, ``VAL_1``, ``VAL_2``.
    """
    rows = left_rows if left_rows is not None else keyed.collapsed_left(al)
    joined = keyed.pairs_to_collapsed_left(al, rows, stream, carry)
    return keyed.long(al, joined, lead=lead, only_diff=True, comp=False, weight=keyed.WEIGHT)


def normalised_rows(al: Alignment, side: str) -> DataFrame:
    """One side's rows on the aligned columns under positional names, trimmed and cast to
    the shared types; works on a stream as well as on a table."""
    names = setdiff.internal_names(al)
    if side == "left":
        return al.left.select(*[c.alias(n) for c, n in zip(al.left_cols(trim=True, typed=True), names)])
    return al.right.select(*[c.alias(n) for c, n in zip(al.right_cols(trim=True, typed=True), names)])


def one_sided_against(
    al: Alignment, arrived: DataFrame, labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Distinct rows on one side only between the static left table and ``arrived`` (rows
    from :func:`normalised_rows` of the stream, repeats allowed), tagged ``src``."""
    names = setdiff.internal_names(al)
    u = normalised_rows(al, "left").select(F.lit(0).alias("_side"), *names).union(
        arrived.select(F.lit(1).alias("_side"), *names)
    )
    g = u.groupBy(*names).agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
    g = g.where(F.col("_lo") == F.col("_hi"))
    tag = F.when(F.col("_lo") == 0, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return g.select(tag.alias("src"), *[F.col(n).alias(p.out) for n, p in zip(names, al.columns)])
