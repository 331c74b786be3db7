"""Finding out by which columns the records of two tables can be paired."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import row_hash
from tablediff.plans.align import Alignment, ColumnPair

SEEDS = (13, 97)
# Sixteenths of all values after which sets that can't reach the least share any more are given up.
CUTS = (0, 2, 4, 8, 16)


def _hashed_rows(al: Alignment, columns: list[ColumnPair]) -> DataFrame:
    """Distinct rows of both tables: ``side`` and two hashes of every value as ``v0, v1 ...``, NULL where the value is.

    Rows lie together by the column that has the most values in common. There most rows are in one partition with their
    partner, so that Spark adds up the counts of both before it sends them on.
    """
    by_name = {p.name: i for i, p in enumerate(al.columns)}
    names = [f"c{i}" for i in range(len(columns))]
    sides = []
    for side, (df, cells) in enumerate(((al.left, al.left_cols(False, True)), (al.right, al.right_cols(False, True)))):
        sides.append(df.select(F.lit(side).alias("side"), *[cells[by_name[p.name]].alias(n) for n, p in zip(names, columns)]))
    rows = sides[0].union(sides[1])
    hashed = lambda n, seed: F.when(F.col(n).isNotNull(), row_hash([F.col(n)], [rows.schema[n].dataType], seed))
    counts = [F.approx_count_distinct(hashed(n, SEEDS[0])).alias(n) for n in names]
    left, right, both = (df.agg(*counts).first() for df in (rows.where("side = 0"), rows.where("side = 1"), rows))
    near = max(names, key=lambda n: left[n] + right[n] - both[n])
    place = F.coalesce(hashed(near, SEEDS[0]), F.xxhash64(*names)).alias("place")
    rows = rows.select(place, "side", *names).repartition("place").distinct()
    hashes = lambda n: F.when(F.col(n).isNotNull(), F.struct(*[hashed(n, s).alias(f"h{s}") for s in SEEDS]))
    return rows.select("side", *[hashes(n).alias(f"v{i}") for i, n in enumerate(names)])


def _value_counts(rows: DataFrame, sets: dict[int, tuple[int, ...]], low: int, high: int) -> DataFrame:
    """Per number of a column set: left rows with values in sixteenths ``low`` to ``high`` of all, how many of them
    ``met`` equal right ones, and how many did so in ``pairs`` of one row each."""
    complete = []
    for n, s in sets.items():
        a, b = (F.xxhash64(*[f"v{i}.h{seed}" for i in s]) for seed in SEEDS)
        there = reduce(Column.__and__, [F.col(f"v{i}").isNotNull() for i in s])
        there = there & F.pmod(a, F.lit(CUTS[-1])).between(low, high - 1)
        complete.append(F.when(there, F.struct(F.lit(n).alias("set"), a.alias("a"), b.alias("b"))))
    values = rows.select("side", F.inline(F.array_compact(F.array(*complete)))).groupBy("set", "a", "b").agg(
        F.count_if(F.col("side") == 0).alias("left"), F.count_if(F.col("side") == 1).alias("right")
    )
    return values.groupBy("set").agg(
        F.sum("left").alias("left"), F.sum(F.when(F.col("right") > 0, F.col("left")).otherwise(0)).alias("met"),
        F.count_if((F.col("left") == 1) & (F.col("right") == 1)).alias("pairs"),
    )


def pairing_columns(al: Alignment, max_columns: int = 3, least_share: float = 0.95) -> DataFrame:
    """Column sets of ``al`` by which at least ``least_share`` of the distinct left rows have exactly one partner.

    Two rows pair by a set if they alone, in either table, have its values, and none of them is NULL. Values compare as stored. Sets that contain
    a smaller one of the result are left out. Result: ``key_columns`` (upper-cased, ascending), ``unique_pairs`` and ``share``.

    The search goes from single columns to larger sets. A left row that finds no equal values by one column finds none by more either.
    So a set where too few rows find any is never extended. Each level goes over the hashed values of both tables part by part.
    A set is given up as soon as the left rows without a partner are too many, whatever the other parts hold; all others are
    counted to the end. Only one row per set and part reaches the driver. Values are compared by two 64-bit hashes.
    """
    columns = sorted(al.columns, key=lambda p: p.name)
    rows = _hashed_rows(al, columns).checkpoint()
    total, *nulls = rows.where("side = 0").agg(F.count("*"), *[F.count_if(F.col(f"v{i}").isNull()) for i in range(len(columns))]).first()
    least = least_share * total
    found: list[tuple[int, ...]] = []
    out, open_sets = [], {()}
    for size in range(1, max_columns + 1):
        sets = [
            s for s in combinations(range(len(columns)), size)
            if all(part in open_sets for part in combinations(s, size - 1)) and not any(set(f) <= set(s) for f in found)
        ]
        if not sets or not total:
            break
        counted = dict(enumerate(sets))
        pairs = Counter()
        unmet, unpaired = (Counter({n: max(nulls[i] for i in s) for n, s in enumerate(sets)}) for _ in range(2))
        # single columns are counted to the end, since each that can be left out saves many larger sets
        for low, high in pairwise(CUTS if size > 1 else (0, CUTS[-1])):
            for r in _value_counts(rows, counted, low, high).collect() if counted else ():
                pairs[r["set"]] += r["pairs"]
                unmet[r["set"]] += r["left"] - r["met"]
                unpaired[r["set"]] += r["left"] - r["pairs"]
            counted = {n: s for n, s in counted.items() if total - unpaired[n] >= least}
        open_sets = set()
        for n, s in enumerate(sets):
            if n in counted and pairs[n] >= least:
                found.append(s)
                out.append(([columns[i].name for i in s], pairs[n], pairs[n] / total))
            elif total - unmet[n] >= least:
                open_sets.add(s)
    return al.left.sparkSession.createDataFrame(out, "key_columns array<string>, unique_pairs bigint, share double")
