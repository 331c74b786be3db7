"""Sorting by a caller's SQL expressions, and numbering sorted rows without moving them to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.operators.setdiff import sort_columns, sort_expression

# Spark's increasing ids hold the partition above this bit and the row within it below
_PARTITION_BIT = 33


def valid_order(df: DataFrame, order_columns: Sequence[str]) -> list[Column]:
    """``order_columns`` as sort columns of ``df``; raises ``ValueError`` naming a bad entry."""
    out = []
    for entry in order_columns:
        try:
            (column,) = sort_columns([entry])
            df.orderBy(column)
            df.select(F.expr(sort_expression(entry)))  # must also be an expression by itself
        except (PySparkException, ValueError) as exc:
            raise ValueError(f"{entry!r} is not a sort expression over {', '.join(df.columns)}") from exc
        out.append(column)
    return out


def numbered(df: DataFrame, order: Sequence[Column], position: str = "position") -> tuple[DataFrame, int]:
    """``df`` with its rows numbered 1, 2, 3 ... in ``order``, and the number of rows.

    The sorted rows are checkpointed, so that their places hold. Counting the rows of each
    partition then gives its first number; only these counts, one per partition, are collected.
    """
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", _PARTITION_BIT)
    counts = placed.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    starts, total = [], 0
    for row in counts:
        starts.append((row["_part"], total))
        total += row["count"]
    first = df.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    within = F.col("_place").bitwiseAND(F.lit((1 << _PARTITION_BIT) - 1))
    rows = placed.join(F.broadcast(first), part == F.col("_part"))
    return rows.select((F.col("_start") + within + 1).alias(position), *df.columns), total
