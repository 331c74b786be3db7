"""The table diff when amounts may differ a little.

A tolerance can't be grouped by: 1.00 matches 1.01 and 1.01 matches 1.02, but 1.00 doesn't match 1.02. So rows are
joined on cells of their amounts, each a few tolerances wide, and on the neighbours of these cells.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import row_hash
from tablediff.operators import setdiff
from tablediff.plans.align import Alignment

SEEDS = (3, 61)
CELL = 4  # width of a cell in tolerances; near rows are then at most one cell apart, also after rounding


def within(a: Column, b: Column, dtype: T.DataType, tolerance: float) -> Column:
    """Whether two amounts are equal or differ by at most ``tolerance``, exactly for decimals."""
    most = F.lit(Decimal(str(tolerance))) if isinstance(dtype, T.DecimalType) else F.lit(float(tolerance))
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= most, F.lit(False))


def tolerant_table_diff(al: Alignment, tolerance: Mapping[str, float], **kw) -> DataFrame:
    """Rows of the table diff that no row of the other side matches within ``tolerance``, a map of column names.

    Two rows match if these columns are equal or differ by at most their tolerance, and all others are equal. The
    other side's rows count as partners whether or not they are in the table diff themselves. ``kw`` is passed to
    :func:`setdiff.table_diff`. Only the few rows of the plain diff are looked up. All other columns take part as two
    64-bit hashes.
    """
    wanted = {n.upper(): t for n, t in tolerance.items()}
    unknown = sorted(set(wanted) - set(al.names))
    if unknown or any(t < 0 for t in wanted.values()):
        raise ValueError(f"no compared column {unknown[0]}" if unknown else "a tolerance must not be negative")
    names = setdiff.internal_names(al)
    near = [i for i, n in enumerate(al.names) if wanted.get(n)]
    if not near:
        return setdiff.table_diff(al, **kw)
    for i in near:
        if not isinstance(al.columns[i].common_type, T.NumericType):
            raise ValueError(f"column {al.names[i]} has no amounts to differ by")
    groups = setdiff.side_groups(al)
    exact = [i for i in range(len(names)) if i not in near]
    dtype = lambda i: groups.schema[names[i]].dataType
    others = [F.col(names[i]) for i in exact] + [F.col(names[i]).isNull() for i in near]
    kinds = [dtype(i) for i in exact] + [T.BooleanType()] * len(near)
    cell = lambda i: F.coalesce(F.rint(F.col(names[i]).cast("double") / (CELL * wanted[al.names[i]])), F.lit(0.0))
    groups = groups.withColumns({
        **{f"_h{n}": row_hash(others, kinds, seed) for n, seed in enumerate(SEEDS)},
        **{f"_cell{i}": cell(i) for i in near},
    })
    alone = groups.where("_lo = _hi").withColumn("_row", F.struct("_lo", "_h0", "_h1", *[names[i] for i in near]))
    partners = groups.select(
        F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), *[F.col(c).alias(f"p{c}") for c in ("_h0", "_h1", *[names[i] for i in near], *[f"_cell{i}" for i in near])]
    )
    steps = F.array(*[F.struct(*[F.lit(float(s)).alias(f"s{i}") for i, s in zip(near, way)]) for way in product((-1, 0, 1), repeat=len(near))])
    looked_up = alone.select("_row", "_lo", "_h0", "_h1", *[names[i] for i in near], *[f"_cell{i}" for i in near], F.explode(steps).alias("step"))
    conditions = [
        F.col("_h0") == F.col("p_h0"),
        F.col("_h1") == F.col("p_h1"),
        *[F.col(f"_cell{i}") + F.col("step")[f"s{i}"] == F.col(f"p_cell{i}") for i in near],
        (F.col("lo") != F.col("_lo")) | (F.col("hi") != F.col("_lo")),  # held by the other side
        *[within(F.col(names[i]), F.col(f"p{names[i]}"), dtype(i), wanted[al.names[i]]) for i in near],
    ]
    matched = looked_up.join(partners, reduce(Column.__and__, conditions), "left_semi").select("_row")
    digest = lambda c: F.to_json(c)  # a struct with NULLs never equals itself in a join, its text does
    matched = matched.select(digest(F.col("_row")).alias("_found")).distinct()
    left = alone.join(matched, digest(F.col("_row")) == F.col("_found"), "left_anti")
    return setdiff.table_diff(al, rows=left.select(*names, F.col("_lo").alias(setdiff.SIDE)), **kw)
