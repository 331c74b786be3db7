"""Comparing two histories of the same thing that are cut into versions at different dates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# side (0 left, 1 right), first day, last day, rank, values
Version = tuple[int, int, int, int, str]
BATCH = 50_000


def unequal_periods(versions: Iterable[Version]) -> Iterator[tuple[int, int, str, str]]:
    """``(from, to, left values, right values)``: the longest runs of days that both sides cover with other values.

    The version of the highest rank that covers a day is in force. One sweep over the days on which a version
    begins or ends.
    """
    starts = sorted(versions, key=itemgetter(1))
    days = sorted({v[1] for v in starts} | {v[2] + 1 for v in starts})
    valid: tuple[list, list] = ([], [])
    run, at = None, 0
    for day, following in zip(days, days[1:]):
        while at < len(starts) and starts[at][1] == day:
            side, _, end, rank, values = starts[at]
            heappush(valid[side], (-rank, end, values))
            at += 1
        for side in valid:
            while side and side[0][1] < day:
                heappop(side)
        both = (valid[0][0][2], valid[1][0][2]) if valid[0] and valid[1] else None
        if run and (both != run[2] or run[1] != day - 1):
            yield run[0], run[1], *run[2]
            run = None
        if both and both[0] != both[1]:
            run = (run[0] if run else day, following - 1, both)
    if run:
        yield run[0], run[1], *run[2]


def differing_periods(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Periods in which both sides cover a ``key`` with other values: ``key, from_date, to_date`` and ``<value>_1, <value>_2``.

    Both sides have ``key``, the dates ``start`` and ``end`` (last day), and the structs ``order`` and ``values``. On a day that several versions
    cover, the one with the greatest ``order`` is in force, of equal ones that with the greatest ``values``; NULL is lowest. Versions without a key
    or a date, or that end before they start, cover no day.

    Of versions for the same period only the winner can count, so the others are dropped before anything is moved. A
    key with very many versions is left with at most one for each pair of dates.
    """
    tagged = [df.select(F.lit(side).alias("side"), key, "start", "end", "order", "values") for side, df in enumerate((left, right))]
    rows = tagged[0].union(tagged[1]).where(F.col(key).isNotNull() & (F.col("start") <= F.col("end")))
    best = rows.groupBy("side", key, "start", "end").agg(F.max(F.struct("order", "values")).alias("version"))
    kind = rows.schema["values"].dataType
    # one shuffle by key: ranks, sorting and the sweep use it
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("version")))
    shown = F.to_json("version.values", {"ignoreNullFields": "false"}).alias("shown")
    plain = ranked.select(F.col(key).alias("key"), "side", F.unix_date("start").alias("first"), F.unix_date("end").alias("last"), "rank", shown)

    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        versions = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        found = []
        for k, group in groupby(versions, key=itemgetter(0)):
            found += [(k, *period) for period in unequal_periods(v[1:] for v in group)]
            if len(found) >= BATCH:
                yield pd.DataFrame(found, columns=["key", "first", "last", "v1", "v2"])
                found = []
        yield pd.DataFrame(found, columns=["key", "first", "last", "v1", "v2"])

    dtype = rows.schema[key].dataType.simpleString()
    periods = plain.mapInPandas(sweep, f"key {dtype}, first int, last int, v1 string, v2 string")
    values = [F.from_json(v, kind).alias(v) for v in ("v1", "v2")]
    periods = periods.select(F.col("key").alias(key), F.date_from_unix_date("first").alias("from_date"), F.date_from_unix_date("last").alias("to_date"), *values)
    return periods.select(key, "from_date", "to_date", *[F.col(f"v{n}")[f.name].alias(f"{f.name}_{n}") for f in kind.fields for n in (1, 2)])
