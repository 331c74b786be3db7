"""Pairing the records of two tables one to one without a key, so that paired records agree as much as possible.

Most records are unchanged and settle at once, see :func:`one_to_one`. Only the others are scored against
their candidates, and split into components that share none. Each component is then solved exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablediff.functions.cells import is_comparable, row_hash
from tablediff.plans.align import Alignment

SEEDS = (5, 71)
# Scored candidates that one task works on, unless a single component has more.
GROUP_PAIRS = 100_000


def best_pairs(gains: Mapping[int, Mapping[int, int]]) -> dict[int, int]:
    """Partner of each right record, so that the sum of ``gains[left][right]`` is the greatest possible.

    Gains are positive whole numbers; a pair without one can't be made. Unpaired left records ask for the same share of a gain,
    at first the greatest gain. They pair wherever the shares of both sides make up the gain, moving
    others along. When nobody else can, they ask for less, until they would pair for nothing.
    """
    level = max((g for offers in gains.values() for g in offers.values()), default=0)
    asks, prices = dict.fromkeys(gains, level), {}
    owner: dict[int, int] = {}
    partner: dict[int, int] = {}
    free = set(gains)

    def place(root: int, came_from: dict[int, int]) -> bool:
        """Pairs ``root`` if a chain of moves makes room; ``came_from`` notes which right records were tried by whom."""
        work = deque([root])
        while work:
            a = work.popleft()
            for b, gain in gains[a].items():
                if b in came_from or asks[a] + prices.get(b, 0) != gain:
                    continue
                came_from[b] = a
                if b in owner:
                    work.append(owner[b])
                    continue
                while True:
                    a = came_from[b]
                    before = partner.get(a)
                    owner[b], partner[a] = a, b
                    if a == root:
                        return True
                    b = before
        return False

    while free and level > 0:
        came_from: dict[int, int] = {}
        placed = {a for a in sorted(free) if place(a, came_from)}
        free -= placed
        if placed:
            continue
        tried = free | {owner[b] for b in came_from}
        gaps = [asks[a] + prices.get(b, 0) - gain for a in tried for b, gain in gains[a].items() if b not in came_from]
        step = min([level, *gaps])
        level -= step
        for a in tried:
            asks[a] -= step
        for b in came_from:
            prices[b] = prices.get(b, 0) + step
    return owner


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node that it is linked to in any number of steps.

    Roots spread to neighbours, then every node takes the root of its root, so long chains close fast.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct().checkpoint()
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        known = roots.toDF("other", "near")
        nearest = both.join(known, "other").groupBy("node").agg(F.min("near").alias("near"))
        spread = roots.join(nearest, "node").select("node", F.least("root", "near").alias("via"), F.col("root").alias("old"))
        jumped = spread.join(spread.select(F.col("node").alias("via"), F.col("via").alias("root")), "via")
        jumped = jumped.select("node", F.least("via", "root").alias("root"), "old").checkpoint()
        roots = jumped.select("node", "root")
        if jumped.where("root <> old").isEmpty():
            return roots


def assign(candidates: DataFrame, group_pairs: int = GROUP_PAIRS) -> DataFrame:
    """The rows of ``candidates`` (``a, b, gain``) that pair each ``a`` and ``b`` at most once, for the greatest sum of gains.

    ``a`` and ``b`` are text and never equal, ``gain`` is a positive whole number, and no pair comes twice. A component of records
    linked by candidates is solved within one task, which needs about 200 bytes per candidate in it.
    """
    roots = components(candidates)
    grouped = candidates.join(roots, F.col("a") == F.col("node"))
    groups = -(-candidates.count() // group_pairs) or 1

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        gains: dict[str, dict[str, int]] = {}
        for a, b, gain in zip(pairs["a"], pairs["b"], pairs["gain"]):
            gains.setdefault(a, {})[b] = gain
        return pd.DataFrame([(a, b, gains[a][b]) for b, a in best_pairs(gains).items()], columns=["a", "b", "gain"])

    group = F.pmod(F.xxhash64("root"), F.lit(groups)).alias("group")
    return grouped.select("a", "b", "gain", group).groupBy("group").applyInPandas(solve, "a string, b string, gain bigint")


def _digest(cells: Sequence[Column], types: Sequence) -> Column:
    return F.struct(*[row_hash(list(cells), list(types), seed).alias(f"h{seed}") for seed in SEEDS])


def _text(side: str, digest: str) -> Column:
    """A record's id as text. It takes three times the room of the digest, so it is made only where it is needed."""
    return F.concat(F.lit(side), F.concat_ws("/", *[F.col(f"{digest}.h{seed}") for seed in SEEDS]))


def _side(al: Alignment, side: int, match_on: Sequence[int], shown: Mapping[str, Column]) -> DataFrame:
    """One side's records with ``id`` (equal for exact repeats), ``row`` (equal if all compared columns are), the
    match keys ``m0, m1 ...``, the columns ``shown`` and the compared cells ``c0, c1 ...``."""
    df, cells = (al.left, al.left_cols(True, True)) if side == 0 else (al.right, al.right_cols(True, True))
    types = [p.common_type for p in al.columns]
    raw = [f for f in df.schema.fields if is_comparable(f.dataType)]
    keys = [F.when(cells[i].cast("string") != "", cells[i].cast("string")).alias(f"m{k}") for k, i in enumerate(match_on)]
    own_id = _digest([df[f"`{f.name}`"] for f in raw], [f.dataType for f in raw])
    digests = F.struct(own_id.alias("id"), _digest(cells, types).alias("row"))
    # exploded, since Spark's planner takes very long over what a plain alias of so many columns implies for them
    rows = df.select("*", F.explode(F.array(digests)).alias("_digests"))
    return rows.select(
        "_digests.id", "_digests.row", *keys, F.struct(*[c.alias(n) for n, c in shown.items()]).alias("shown"),
        *[c.alias(f"c{i}") for i, c in enumerate(cells)],
    )


def one_to_one(
    al: Alignment, match_on: Sequence[str], left_shown: Mapping[str, Column], right_shown: Mapping[str, Column], group_pairs: int = GROUP_PAIRS
) -> DataFrame:
    """Pairs of left and right records, each in one pair at most, that agree in the most columns of ``al`` in total.

    Two records may pair if they are equal in a column of ``match_on``; NULL and empty text match nothing. Exact repeats are
    one record. Result: the columns ``left_shown`` and ``right_shown`` of both and ``agreeing``, the number of equal columns.

    Two records that agree in everything are paired right away if all other candidates of both come by
    one and the same match column. That never costs anything: whoever else might have had them can have each other,
    and differ no more than both differed from these two. So a value that very many
    records share, such as a default time, costs only as many candidates as there are changed records with it.
    """
    places = [al.names.index(n.upper()) for n in match_on]
    keys = [f"m{k}" for k in range(len(match_on))]
    sides = [_side(al, s, places, shown) for s, shown in enumerate((left_shown, right_shown))]
    left = sides[0].select(F.lit(0).alias("side"), "row", *keys, "id", F.col("shown").alias("l"))
    right = sides[1].select(F.lit(1).alias("side"), "row", *keys, "id", F.col("shown").alias("r"))
    # equal rows of both sides meet once; exact repeats, their numbers and their pairs are all found in that place
    rows = left.unionByName(right, allowMissingColumns=True).repartition("row").dropDuplicates(["row", "side", "id"])
    order = Window.partitionBy("row", "side").orderBy(_text("", "id"))
    of = lambda side, name: F.first(F.when(F.col("side") == side, F.col(name)), ignorenulls=True)
    records = rows.withColumn("copy", F.row_number().over(order)).groupBy("row", "copy").agg(
        of(0, "id").alias("a"), of(1, "id").alias("b"), of(0, "l").alias("l"), of(1, "r").alias("r"),
        *[F.coalesce(of(0, k), of(1, k)).alias(k) for k in keys],
    ).drop("row", "copy")
    # match values that differing records share
    both = sides[0].select("row", *keys).union(sides[1].select("row", *keys))
    halves = [F.col(f"row.h{seed}") for seed in SEEDS]
    differ = reduce(Column.__or__, [F.min(h) < F.max(h) for h in halves])
    for k in keys:
        used = both.where(F.col(k).isNotNull()).groupBy(k).agg(differ.alias("differ"))
        records = records.join(used.where("differ").select(k, F.lit(1).alias(f"shared_{k}")), k, "left")
    matched = reduce(Column.__or__, [F.col(k).isNotNull() for k in keys])
    ways = reduce(Column.__add__, [F.coalesce(f"shared_{k}", F.lit(0)) for k in keys])
    settled = F.col("a").isNotNull() & F.col("b").isNotNull() & matched & (ways <= 1)
    records = records.select("a", "b", "l", "r", settled.alias("settled")).checkpoint()

    def others(side: int, own: str, mark: str) -> DataFrame:
        left_over = records.where(f"NOT settled AND {own} IS NOT NULL").select(F.col(own).alias("id"))
        rows = sides[side].drop("row").join(left_over, "id", "left_semi").dropDuplicates(["id"])
        rows = rows.withColumn("id", _text(mark[0], "id"))
        return rows.select(*[F.col(c).alias(f"{mark}{c}") for c in rows.columns])

    changed = others(0, "a", "l_").checkpoint(), others(1, "b", "r_").checkpoint()
    agreeing = sum(F.col(f"l_c{i}").eqNullSafe(F.col(f"r_c{i}")).cast("bigint") for i in range(len(al.columns)))
    found = []
    for k, key in enumerate(keys):
        pairs = changed[0].join(changed[1], F.col(f"l_{key}") == F.col(f"r_{key}"))
        for earlier in keys[:k]:  # a pair that matches twice comes once
            pairs = pairs.where(~F.coalesce(F.col(f"l_{earlier}") == F.col(f"r_{earlier}"), F.lit(False)))
        found.append(pairs.select(F.col("l_id").alias("a"), F.col("r_id").alias("b"), agreeing.alias("gain")))
    candidates = reduce(DataFrame.unionAll, found).checkpoint()
    chosen = assign(candidates, group_pairs)
    chosen = chosen.join(changed[0].select(F.col("l_id").alias("a"), F.col("l_shown").alias("l")), "a")
    chosen = chosen.join(changed[1].select(F.col("r_id").alias("b"), F.col("r_shown").alias("r")), "b")
    unchanged = records.where("settled").select("l", "r", F.lit(len(al.columns)).cast("bigint").alias("gain"))
    return unchanged.unionByName(chosen.select("l", "r", "gain")).select("l.*", "r.*", F.col("gain").alias("agreeing"))
