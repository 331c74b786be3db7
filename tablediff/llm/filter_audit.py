"""What quality filters remove, alone and in every order they can run in.

A document that several filters reject is removed by whichever runs first, so the count of a single run says
little about a filter. The audit counts every order, from one pass over the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablediff.llm.common import SPACES, documents, slices, utf8, word_bounds
from tablediff.sources.tables import read_parquet_table

# What a byte does in UTF-8 text: continue a word, count as a capital or symbol, begin a code point.
WORD, CAPITAL, SYMBOL, BEGINS = 1, 2, 4, 8
SYMBOLS = b"#$%&*|"


def byte_table() -> np.ndarray:
    """The action flags of each of the 256 byte values."""
    return np.array(
        [
            WORD * (b not in SPACES) | CAPITAL * (65 <= b <= 90) | SYMBOL * (b in SYMBOLS) | BEGINS * (b & 0xC0 != 0x80)
            for b in range(256)
        ],
        dtype=np.uint8,
    )


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


PROFILE = "n_words bigint, n_distinct bigint, n_capitals bigint, n_symbols bigint, n_chars bigint, digest binary"


def text_profiles(docs: DataFrame, carry: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the text column ``carry`` and counts of the whole text per row: words, distinct words, capitals
    (A-Z), symbols, code points, and its SHA-256.

    Each byte is looked up once in a table of actions. A word is everything between ASCII white space. The
    spans of words go into a hash table that compares their bytes, so that two words never count as one. A NULL
    text reads as empty.
    """
    table = byte_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            data, offsets = utf8(part.column(2))
            actions = table[data]
            starts, ends, first = word_bounds((actions & WORD) > 0, offsets)
            content, starts, ends = data.tobytes(), starts.tolist(), ends.tolist()
            distinct = [
                len({content[a:b] for a, b in zip(starts[i:j], ends[i:j])}) for i, j in zip(first[:-1].tolist(), first[1:].tolist())
            ]
            digests = [hashlib.sha256(content[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            counts = [np.diff(first), np.array(distinct, dtype=np.int64), *[_per_text(actions & flag, offsets) for flag in (CAPITAL, SYMBOL, BEGINS)]]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), *map(pa.array, counts), pa.array(digests, pa.binary())],
                ["k", "c", "n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars", "digest"],
            )

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(carry).cast("string").alias("c"), F.col(text).alias("t"))
    return rows.mapInArrow(run, f"k bigint, c string, {PROFILE}").withColumnsRenamed({"k": key, "c": carry})


def effects_by_order(outcomes: DataFrame, filters: str, losses: dict[str, str]) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, per ``part``.

    ``outcomes`` has ``part``, ``failed`` (the letters of the filters that a document fails) and ``documents``,
    how many there are; all other columns count some of them. Result, one row per part, ``filter_order`` and ``step``:
    documents ``kept`` so far, ``removed`` here, ``redundant`` (removed earlier, though they fail here too), ``unique_fails``
    (fail nothing else), those removed here that the columns in ``losses`` count, and ``shapley``: the filter's
    removals, summed over all orders. Of m filters that a document fails each comes first in 1/m of the orders.
    """
    outcomes = outcomes.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("documents", *losses.values())])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = outcomes.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    here = F.expr("substring(filter_order, step, 1)")
    fails, late = F.contains("failed", here), F.expr("translate(failed, substring(filter_order, 1, step - 1), '') <> failed")
    removed = fails & ~late
    count = lambda which, of="documents": F.coalesce(F.sum(F.when(which, F.col(of))), F.lit(0)).cast("bigint")
    share = F.expr(f"documents * {factorial(len(filters))} div length(failed)")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~late).alias("kept"),
        count(removed).alias("removed"),
        count(fails & late).alias("redundant"),
        count(F.col("failed") == here).alias("unique_fails"),
        *[count(removed, of).alias(name) for name, of in losses.items()],
        F.coalesce(F.sum(F.when(fails, share)), F.lit(0)).cast("bigint").alias("shapley"),
    )


# Letters of the filters and when a text fails them; the last one, E, fails copies.
FAILS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
COPY = "E"


def document_outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents by language, failed filters and labels.

    A document is a copy if one with a smaller id has the same text (by SHA-256), in any language. One
    without an id is never a copy. A document is good or toxic if any of its labels says so.
    Copies are counted by text and id before they are compared, so no group of them meets in one task.
    """
    failed = F.concat(*[F.when(F.expr(test), letter).otherwise("") for letter, test in FAILS.items()])
    profiles = text_profiles(docs, "lang").select("doc_id", "digest", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "part", "failed", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]]
    by_id = profiles.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("rows"))
    texts = by_id.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("first"),
    )
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("unnamed") + F.when(F.col("first.doc_id") == earliest, F.col("first.rows")).otherwise(0)
    texts = texts.withColumn("originals", originals)
    split = F.array(
        F.struct("failed", F.col("originals").alias("documents")),
        F.struct(F.concat("failed", F.lit(COPY)).alias("failed"), (F.col("rows") - F.col("originals")).alias("documents")),
    )
    outcomes = texts.select("part", "good", "toxic", F.inline(split))
    outcomes = outcomes.where("documents > 0")
    return outcomes.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), *[F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of five filters on all documents, in all 120 orders, per language.

    The filters reject texts under 100 words (A), with less than 80% distinct words (B), over 10% capitals (C),
    with symbols such as ``#`` or ``|`` (D), and copies (E). A table without documents gives no rows.
    """
    outcomes = document_outcomes(documents(spark, data_dir), read_parquet_table(spark, data_dir, "labels"))
    return effects_by_order(outcomes, "".join(FAILS) + COPY, {"good_lost": "good", "toxic_lost": "toxic"})
