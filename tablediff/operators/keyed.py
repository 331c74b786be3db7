"""Record-level comparison: pair rows of the two sides by key and judge every cell.

One inner equi-join pairs each left row with each right row whose key values are equal and
non-NULL (duplicates multiply, m x n). Everything else is a projection over that join:

* wide form: left value, right value and verdict per column on one row;
* long form: one row per pair and column, produced by ``inline`` over an array of structs, so
  N columns cost one join and one ``Generate`` rather than N joins;
* mismatch-only forms build a struct only for DIFF cells and drop the rest before ``inline``,
  so SAME cells are never rendered or materialised;
* per-column statistics aggregate verdict flags straight off the join, without exploding.

Keys are never trimmed (a padded key finds no partner), while compared cells are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import DIFF, col, distinct_rows, render, same, verdict
from tablediff.plans.align import Alignment, ColumnPair


def _l(i: int) -> Column:
    return F.col(f"_l{i}")


def _r(i: int) -> Column:
    return F.col(f"_r{i}")


def _k(j: int) -> Column:
    return F.col(f"_k{j}")


def side_projection(
    al: Alignment, side: str, df: DataFrame | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Keys as ``_k*``/``_rk*`` and raw compared cells as ``_l*``/``_r*`` for one side.

    ``carry`` names extra physical columns kept as ``_x_<name>`` (e.g. a load batch).
    """
    if side == "left":
        base = al.left if df is None else df
        cols = [col(k.left.physical, base).alias(f"_k{j}") for j, k in enumerate(al.keys)]
        cols += [col(p.left.physical, base).alias(f"_l{i}") for i, p in enumerate(al.columns)]
    else:
        base = al.right if df is None else df
        cols = [col(k.right.physical, base).alias(f"_rk{j}") for j, k in enumerate(al.keys)]
        cols += [col(p.right.physical, base).alias(f"_r{i}") for i, p in enumerate(al.columns)]
    cols += [col(c, base).alias(f"_x_{c}") for c in carry]
    return base.select(*cols)


def key_condition(al: Alignment, null_safe: bool = False) -> Column:
    conds = []
    for j in range(len(al.keys)):
        lk, rk = F.col(f"_k{j}"), F.col(f"_rk{j}")
        conds.append(lk.eqNullSafe(rk) if null_safe else lk == rk)
    return reduce(lambda a, b: a & b, conds)


def pairs(
    al: Alignment,
    *,
    left: DataFrame | None = None,
    right: DataFrame | None = None,
    null_safe: bool = False,
    carry_right: Sequence[str] = (),
) -> DataFrame:
    """Inner join of the two sides on the alignment's keys.

    ``left``/``right`` replace the sides (e.g. pre-filtered versions of them) and must carry
    the same columns. With plain equality Spark adds ``IS NOT NULL`` filters below the join,
    so NULL keys are dropped before the shuffle; ``null_safe`` pairs NULL with NULL instead.
    """
    if not al.keys:
        raise ValueError("a keyed comparison needs at least one key column")
    lp = side_projection(al, "left", left)
    rp = side_projection(al, "right", right, carry_right)
    return lp.join(rp, key_condition(al, null_safe), "inner")


WEIGHT = "_w"


def weighted_pairs(al: Alignment) -> DataFrame:
    """Pairs of distinct rows with ``_w``, the number of row pairs each one stands for.

    Each side is first collapsed to its distinct rows (keys and compared cells) with a
    multiplicity, by an aggregation whose map-side combining shrinks repeated rows before
    any shuffle. Joining distinct rows and weighting by ``n_left * n_right`` gives exactly
    the counts of the full m x n pairing, while a key held by many copies on both sides
    costs one joined row instead of m x n. Summaries over pairs use this; results that list
    every pair use :func:`pairs`.
    """
    if not al.keys:
        raise ValueError("a keyed comparison needs at least one key column")
    lp = side_projection(al, "left")
    rp = side_projection(al, "right")
    lp, rp = distinct_rows(lp, "_nl"), distinct_rows(rp, "_nr")
    joined = lp.join(rp, key_condition(al), "inner")
    return joined.withColumn(WEIGHT, F.col("_nl") * F.col("_nr")).drop("_nl", "_nr")


# rows generated from one weighted row by a single task before the work is spread out
REPLICATION_CHUNK = 10_000


def replicate(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight column.

    Each row is split into chunks of at most :data:`REPLICATION_CHUNK` repeats (one chunk
    for all but very heavy rows). The chunk rows are hash-partitioned on their values and
    chunk number, which spreads a heavy row's chunks over many tasks, and each chunk is then
    expanded in place. The input is evaluated once, and no task or array holds more than
    one chunk's worth of repeats of a row.
    """
    w = F.col(weight)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((w - 1) / REPLICATION_CHUNK)))
    ).withColumn("_n", F.least(F.lit(REPLICATION_CHUNK), w - F.col("_chunk") * REPLICATION_CHUNK))
    spread = chunks.repartition(*[F.col(c) for c in chunks.columns])
    out = spread.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))))
    return out.drop("_rep", "_chunk", "_n", weight)


def collapsed_left(al: Alignment) -> DataFrame:
    """The left side's projection (keys and compared cells) as distinct rows with their
    multiplicity in ``_w``; map-side combining shrinks repeated rows before the shuffle."""
    return distinct_rows(side_projection(al, "left"), WEIGHT)


def pairs_to_collapsed_left(
    al: Alignment, left_rows: DataFrame, right: DataFrame, carry_right: Sequence[str] = ()
) -> DataFrame:
    """Join ``right`` rows (a table or a stream) to distinct left rows from
    :func:`collapsed_left`; each joined row stands for ``_w`` pairs."""
    rp = side_projection(al, "right", right, carry_right)
    return left_rows.join(rp, key_condition(al), "inner")


def _count_where(cond: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def cell_same(al: Alignment, i: int) -> Column:
    p = al.columns[i]
    return same(_l(i), _r(i), p.left.dtype, p.right.dtype)


def key_columns(al: Alignment) -> list[Column]:
    return [_k(j).alias(k.out) for j, k in enumerate(al.keys)]


def wide_columns(al: Alignment) -> list[Column]:
    """``<left>_t1``, ``<right>_t2`` (raw typed values) and ``<UPPER>_cmp`` per column."""
    out: list[Column] = []
    for i, p in enumerate(al.columns):
        out += [
            _l(i).alias(f"{p.left.common}_t1"),
            _r(i).alias(f"{p.right.common}_t2"),
            verdict(_l(i), _r(i), p.left.dtype, p.right.dtype).alias(f"{p.name}_cmp"),
        ]
    return out


def any_diff(al: Alignment) -> Column:
    return reduce(lambda a, b: a | b, [~cell_same(al, i) for i in range(len(al.columns))])


def wide(
    al: Alignment, joined: DataFrame, lead: list[Column] | None = None, weight: str | None = None
) -> DataFrame:
    """Side-by-side form; with ``weight`` each row is repeated for the pairs it stands for."""
    lead = list(lead if lead is not None else key_columns(al))
    if weight:
        return replicate(joined.select(*lead, F.col(weight), *wide_columns(al)), weight)
    return joined.select(*lead, *wide_columns(al))


def _cell_struct(p: ColumnPair, i: int, comp: Column) -> Column:
    return F.struct(
        F.lit(p.name).alias("COL_NM"),
        render(_l(i)).alias("VAL_1"),
        render(_r(i)).alias("VAL_2"),
        comp.alias("COMP"),
    )


def cell_array(al: Alignment, only_diff: bool = False) -> Column:
    """Array of ``(COL_NM, VAL_1, VAL_2, COMP)`` structs, one per compared column."""
    if not only_diff:
        return F.array(
            *[
                _cell_struct(p, i, verdict(_l(i), _r(i), p.left.dtype, p.right.dtype))
                for i, p in enumerate(al.columns)
            ]
        )
    items = [
        F.when(~cell_same(al, i), _cell_struct(p, i, F.lit(DIFF)))
        for i, p in enumerate(al.columns)
    ]
    return F.filter(F.array(*items), lambda s: s.isNotNull())


def cells_where(
    al: Alignment,
    joined: DataFrame,
    keep: Callable[[int, ColumnPair], Column | None],
    lead: list[Column] | None = None,
    comp: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Long form restricted to the cells where ``keep(i, pair)`` holds.

    ``keep`` may return None to leave a column out entirely. Structs are built only for kept
    cells, so the others are neither rendered nor materialised. ``weight`` repeats kept
    cells as in :func:`long`.
    """
    items = []
    for i, p in enumerate(al.columns):
        cond = keep(i, p)
        if cond is None:
            continue
        items.append(
            F.when(cond, _cell_struct(p, i, verdict(_l(i), _r(i), p.left.dtype, p.right.dtype)))
        )
    lead = list(lead if lead is not None else key_columns(al))
    if weight:
        lead.append(F.col(weight))
    if not items:
        raise ValueError("no column can satisfy the cell filter")
    out = joined.select(*lead, F.inline(F.filter(F.array(*items), lambda s: s.isNotNull())))
    out = out if comp else out.drop("COMP")
    return replicate(out, weight) if weight else out


def long(
    al: Alignment,
    joined: DataFrame,
    lead: list[Column] | None = None,
    only_diff: bool = False,
    comp: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """One row per pair and compared column: lead columns, COL_NM, VAL_1, VAL_2[, COMP].

    With ``weight`` (``joined`` from :func:`weighted_pairs`) each cell is repeated as many
    times as the pairs its joined row stands for, after the DIFF filter, so copies of a
    row cost a join of one row each and only their mismatching cells are multiplied.
    """
    lead = lead if lead is not None else key_columns(al)
    if weight:
        lead = [*lead, F.col(weight)]
    exploded = joined.select(*lead, F.inline(cell_array(al, only_diff)))
    if not comp:
        exploded = exploded.drop("COMP")
    return replicate(exploded, weight) if weight else exploded


def verdict_counts(al: Alignment, joined: DataFrame, weight: str | None = None) -> DataFrame:
    """Per compared column: ``COL_NM``, ``diff_cells``, ``same_cells`` over all pairs.

    One global aggregation of 2N counters (partial per task, then one tiny merge), unpivoted
    afterwards; no cell is exploded into its own row. With ``weight`` each joined row counts
    as that many pairs (see :func:`weighted_pairs`).
    """
    aggs = []
    for i in range(len(al.columns)):
        s = cell_same(al, i)
        aggs += [_count_where(~s, weight).alias(f"d{i}"), _count_where(s, weight).alias(f"s{i}")]
    one = joined.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p.name).alias("COL_NM"),
                        F.col(f"d{i}").alias("diff_cells"),
                        F.col(f"s{i}").alias("same_cells"),
                    )
                    for i, p in enumerate(al.columns)
                ]
            )
        )
    )


def null_breakdown(al: Alignment, joined: DataFrame, weight: str | None = None) -> DataFrame:
    """Per compared column: pairs with both NULL, only one NULL, equal values, different values."""
    aggs = []
    for i, p in enumerate(al.columns):
        ln, rn = _l(i).isNull(), _r(i).isNull()
        s = cell_same(al, i)
        aggs += [
            _count_where(ln & rn, weight).alias(f"bn{i}"),
            _count_where(ln & ~rn, weight).alias(f"ln{i}"),
            _count_where(~ln & rn, weight).alias(f"rn{i}"),
            _count_where(~ln & ~rn & s, weight).alias(f"sv{i}"),
            _count_where(~ln & ~rn & ~s, weight).alias(f"dv{i}"),
        ]
    one = joined.agg(*aggs)
    fields = ["both_null", "left_null", "right_null", "same_value", "diff_value"]
    prefixes = ["bn", "ln", "rn", "sv", "dv"]
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p.name).alias("COL_NM"),
                        *[F.col(f"{pre}{i}").alias(f) for pre, f in zip(prefixes, fields)],
                    )
                    for i, p in enumerate(al.columns)
                ]
            )
        )
    )
