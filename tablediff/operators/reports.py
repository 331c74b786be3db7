"""Summaries over a comparison: where keys are missing, repeated or mismatching.

All aggregations here are fixed-size per group (counts, sums, bit masks), so Spark's partial
aggregation shrinks each group on the map side; a key or column holding a third of all rows
costs one partial record per task, never one oversized task. Top-k examples are taken in two
rounds (per salted bucket, then per group) so no group is ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablediff.functions.cells import col, normalize
from tablediff.operators import keyed
from tablediff.operators.setdiff import set_counts
from tablediff.plans.align import Alignment

_MASK_BITS = 62


def key_presence(al: Alignment, labels: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Distinct key values of one side with no equal key on the other.

    A key with a NULL part never equals anything, so it stays on its own side.
    """
    names = [f"_k{j}" for j in range(len(al.keys))]
    lp = al.left.select(
        F.lit(0).alias("_s"), *[col(k.left.physical, al.left).alias(n) for k, n in zip(al.keys, names)]
    )
    rp = al.right.select(
        F.lit(1).alias("_s"),
        *[col(k.right.physical, al.right).alias(n) for k, n in zip(al.keys, names)],
    )
    u = lp.union(rp)
    has_null = reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])
    u = u.withColumn("_iso", F.when(has_null, F.col("_s")))
    g = u.groupBy(*names, "_iso").agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    g = g.where(F.col("_lo") == F.col("_hi"))
    side = F.when(F.col("_lo") == 0, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return g.select(side.alias("side"), *[F.col(n).alias(k.out) for n, k in zip(names, al.keys)])


def duplicate_keys(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """Keys held by more than one row: ``side``, the keys, ``row_count``, ``distinct_rows``.

    NULL key parts group together. Distinct rows compare all columns raw. Rows are first
    collapsed per (key, row) with counts, then per key, both with map-side combining.
    """
    allc = [col(c, df) for c in df.columns]
    per_row = df.groupBy(*allc).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*[col(k) for k in keys]).agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(side).alias("side"), *[col(k) for k in keys], "row_count", "distinct_rows"
    )


def _diff_masks(al: Alignment) -> list[Column]:
    """Bit masks of the DIFF columns of one pair, 62 columns per bigint word."""
    words = []
    n = len(al.columns)
    for start in range(0, n, _MASK_BITS):
        terms = [
            F.when(~keyed.cell_same(al, i), F.lit(1 << (i - start))).otherwise(F.lit(0))
            for i in range(start, min(n, start + _MASK_BITS))
        ]
        words.append(reduce(lambda a, b: a + b, terms).cast("bigint"))
    return words


def _diff_count(al: Alignment) -> Column:
    return reduce(
        lambda a, b: a + b,
        [F.when(~keyed.cell_same(al, i), 1).otherwise(0) for i in range(len(al.columns))],
    )


def key_mismatch_summary(al: Alignment, joined: DataFrame, weight: str | None = None) -> DataFrame:
    """Per key forming a pair: ``pairs``, ``diff_cells`` and ``diff_columns`` (sorted names).

    With ``weight`` each joined row stands for that many pairs (see ``keyed.weighted_pairs``).
    """
    masks = _diff_masks(al)
    keys = [f"_k{j}" for j in range(len(al.keys))]
    w = F.col(weight) if weight else F.lit(1)
    per_pair = joined.select(
        *keys,
        w.alias("_pw"),
        (_diff_count(al) * w).alias("_d"),
        *[m.alias(f"_m{i}") for i, m in enumerate(masks)],
    )
    g = per_pair.groupBy(*keys).agg(
        F.sum("_pw").cast("bigint").alias("pairs"),
        F.sum("_d").cast("bigint").alias("diff_cells"),
        *[F.bit_or(f"_m{i}").alias(f"_m{i}") for i in range(len(masks))],
    )
    names = []
    for i, p in enumerate(al.columns):
        w, b = divmod(i, _MASK_BITS)
        names.append(
            F.when(F.col(f"_m{w}").bitwiseAND(F.lit(1 << b)) != 0, F.lit(p.name))
        )
    cols = F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))
    return g.select(
        *[F.col(n).alias(k.out) for n, k in zip(keys, al.keys)],
        "pairs",
        "diff_cells",
        cols.alias("diff_columns"),
    )


def first_per_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    k: int,
    rank_column: str = "rn",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` (ascending, NULLs first).

    Round one ranks inside ``(group, bucket)`` slices, where the bucket is a hash of the
    ordering columns, and keeps ``k`` per slice; round two ranks the at most ``k * buckets``
    survivors of each group. A group holding most rows is thus ranked by many tasks.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order]
    salted = df.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)))
    w1 = Window.partitionBy(group, "_b").orderBy(*ordering)
    kept = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*ordering)
    ranked = kept.withColumn(rank_column, F.row_number().over(w2)).where(F.col(rank_column) <= k)
    return ranked.drop("_b", "_r")


def top_counts(counts: DataFrame, name: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest positive ``value``, ties broken by ``name``: rn, name, value.

    ``counts`` holds one row per compared column, so the ranking runs over a bounded table.
    """
    kept = counts.where(F.col(value) > 0)
    w = Window.orderBy(F.col(value).desc(), F.col(name).asc())
    return (
        kept.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k)
        .select("rn", name, value)
    )


def reconciliation_summary(al: Alignment, joined: DataFrame, weight: str | None = None) -> DataFrame:
    """One-row scorecard: input sizes, distinct and one-sided rows, matched pairs, pairs with
    a mismatch and mismatching cells.

    The set counts and the pair counts are two one-row aggregations (one over the tagged
    union, one over the key join); they are merged by a union and a per-column max rather
    than by a join.
    """
    sets = set_counts(al)
    n_diff = _diff_count(al)
    w = F.col(weight) if weight else F.lit(1)
    pair_stats = joined.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("matched_pairs"),
        F.coalesce(F.sum(F.when(n_diff > 0, w)), F.lit(0)).cast("bigint").alias("pairs_with_diff"),
        F.coalesce(F.sum(n_diff * w), F.lit(0)).cast("bigint").alias("diff_cells"),
    )
    set_cols = ["left_rows", "right_rows", "left_distinct", "right_distinct", "left_only", "right_only"]
    pair_cols = ["matched_pairs", "pairs_with_diff", "diff_cells"]
    a = sets.select(*set_cols, *[F.lit(None).cast("bigint").alias(c) for c in pair_cols])
    b = pair_stats.select(*[F.lit(None).cast("bigint").alias(c) for c in set_cols], *pair_cols)
    return a.unionByName(b).agg(*[F.max(c).alias(c) for c in set_cols + pair_cols])


def value_mapping(
    al: Alignment, joined: DataFrame, column: str, weight: str | None = None,
    names: tuple[str, str] = ("value_1", "value_2"),
) -> DataFrame:
    """How values of one column map from the left side to the right, over record pairs.

    One row per (left value, right value) seen in a pair: ``pairs``, ``share`` (of the pairs
    with that left value) and ``is_primary`` (the most frequent right value for the left
    value, ties to the smallest). Values are normalised like cells; NULL is a value of its
    own. Everything is a fixed-size aggregation, so a left value held by most rows is still
    reduced map-side.
    """
    index = {p.name: i for i, p in enumerate(al.columns)}
    i = index[column.upper()]
    p = al.columns[i]
    w = F.col(weight) if weight else F.lit(1)
    lv = normalize(F.col(f"_l{i}"), p.left.dtype).alias("_v1")
    rv = normalize(F.col(f"_r{i}"), p.right.dtype).alias("_v2")
    combos = joined.select(lv, rv, w.alias("_w1")).groupBy("_v1", "_v2").agg(
        F.sum("_w1").cast("bigint").alias("pairs")
    )
    per_left = combos.groupBy(F.col("_v1").alias("_p1")).agg(
        F.sum("pairs").alias("_total"),
        F.min(F.struct((-F.col("pairs")).alias("_neg"), F.col("_v2").alias("_best"))).alias("_top"),
    )
    out = combos.join(per_left, combos["_v1"].eqNullSafe(per_left["_p1"]), "inner")
    return out.select(
        F.col("_v1").alias(names[0]),
        F.col("_v2").alias(names[1]),
        "pairs",
        (F.col("pairs") / F.col("_total")).alias("share"),
        F.col("_v2").eqNullSafe(F.col("_top._best")).alias("is_primary"),
    )
