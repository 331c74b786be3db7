"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import documents
from tablediff.llm.mixing import WORD

CAPACITIES = (1024, 2048, 4096, 8192)
# What a sequence costs besides its length, in the same unit: the fixed part of a training step.
OVERHEAD = 64
# Documents packed together. More fill sequences no better and take longer in one task.
SHARD_ROWS = 4096

PLACED = "id bigint, piece int, piece_start bigint, piece_length int, sequence_id string, sequence_offset int, sequence_capacity int"


def pack(lengths: Sequence[int], capacities: Sequence[int], overhead: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Place items of ``lengths`` into bins: ``(bin, offset)`` per item, and each bin's capacity.

    Longest first, an item goes to the open bin it leaves the least room in. If none has room,
    a bin opens with the capacity that costs least per unit still to be packed into it. In the
    end every bin shrinks to the smallest capacity that holds its contents. No item may exceed the
    largest capacity.
    """
    sizes = sorted(capacities)
    left = sum(lengths)
    room: list[tuple[int, int]] = []  # (free units, bin), fullest first
    used: list[int] = []
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need = lengths[item]
        at = bisect_left(room, (need, -1))
        if at < len(room):
            free, target = room.pop(at)
        else:
            fitting = sizes[bisect_left(sizes, need) :]
            free = min(fitting, key=lambda c: ((c + overhead) / min(c, left), c))
            target = len(used)
            used.append(0)
        places[item] = (target, used[target])
        used[target] += need
        left -= need
        if free > need:
            insort(room, (free - need, target))
    return places, [sizes[bisect_left(sizes, u)] for u in used]


def pack_documents(
    lengths: DataFrame, capacities: Sequence[int] = CAPACITIES, overhead: int = OVERHEAD, key: str = "doc_id", length: str = "length"
) -> DataFrame:
    """Where every document of ``lengths`` goes: one row per piece.

    A document longer than the largest capacity is cut into pieces of that capacity and a rest; no
    unit is lost. ``piece_start`` counts from the document's start and ``sequence_offset`` from
    the sequence's. A document with NULL or no length has one row without a sequence. Rows
    that repeat a key are packed each on its own.

    Rows are dealt at random to shards of about ``SHARD_ROWS`` and each shard is packed by itself,
    so that neither a hot source nor a large table meets in one task.
    """
    shards = max(1, -(-lengths.count() // SHARD_ROWS))
    largest = max(capacities)
    # the row number spreads copies that share a key
    shard = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(shards)).cast("int")
    rows = lengths.select(F.col(key).cast("bigint").alias("id"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("bigint").alias("n"))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "n"], kind="stable")
        pieces = [
            (key, i, i * largest, min(largest, n - i * largest))
            for key, n in zip(rows["id"].astype("Int64"), rows["n"].tolist())
            for i in range(max(1, -(-n // largest)))
        ]
        full = [i for i, p in enumerate(pieces) if p[3]]
        places, sizes = pack([pieces[i][3] for i in full], capacities, overhead)
        shard = rows["shard"].iloc[0]
        where = {i: (f"{shard}-{b}", offset, sizes[b]) for i, (b, offset) in zip(full, places)}
        out = pd.DataFrame([(*p, *where.get(i, (None, None, None))) for i, p in enumerate(pieces)], columns=_COLUMNS)
        return out.astype({"id": "Int64", "sequence_offset": "Int64", "sequence_capacity": "Int64"})

    packed = rows.withColumn("shard", shard).groupBy("shard").applyInPandas(place, PLACED)
    return packed.withColumnRenamed("id", key)


_COLUMNS = [c.split()[0] for c in PLACED.split(", ")]


def with_word_lengths(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.regexp_count("text", F.lit(WORD)).alias("length"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 to 8,192 words."""
    return pack_documents(with_word_lengths(documents(spark, data_dir)))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` and their places in training sequences."""
    return pack_documents(with_word_lengths(docs))
