"""Importance resampling: drawing the documents that look most like a target collection.

Runs of words are hashed to buckets. A bucket that is more frequent in the target than in the corpus adds to a
document's weight. Random noise turns the highest weights into a random draw.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablediff.llm.common import documents, slices, stored
from tablediff.sources.tables import read_parquet_table

# digits, lower-case letters and every byte of other characters make words; A-Z are lower-cased before
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
LONGEST = 3  # words in a feature


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Words of ``text`` and the buckets of its features: all runs of 1 to 3 words, repeats included.

    The bucket is the CRC-32 of the words joined by spaces. The checksum of a longer run continues that of the shorter.
    """
    words = WORD.findall(text.lower())
    spaced = [b" " + w for w in words]
    sums = list(map(crc32, words))
    found = [sums]
    for n in range(1, LONGEST):
        sums = list(map(crc32, spaced[n:], sums))
        found.append(sums)
    return len(words), np.concatenate([np.array(s, dtype=np.int64) for s in found]) % BUCKETS


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in column.cast(pa.large_binary()))


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Features of all rows in each bucket. A task sends one count per bucket, whatever it reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for part in slices(batches, "t"):
            for content in _texts(part.column(0)):
                counts += np.bincount(feature_buckets(content)[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = docs.select(F.col(text).alias("t")).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in found.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature adds to the weight: the log ratio of its bucket's smoothed shares, in thousandths."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def noise(key: int | None, seed: int) -> int:
    """Repeatable Gumbel noise of a document, in thousandths."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def weighted(docs: DataFrame, gains: np.ndarray, seed: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_features, weight, score`` per row. A NULL text has no words and weight 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            rows = []
            for k, content in zip(part.column(0).to_pylist(), _texts(part.column(1))):
                words, buckets = feature_buckets(content)
                weight = int(gains[buckets].sum())
                rows.append((words, len(buckets), weight, weight + noise(k, seed)))
            columns = np.array(rows, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["k", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(run, "k bigint, n_words bigint, n_features bigint, weight bigint, score bigint").withColumnRenamed("k", key)


# Sorted runs that give splitters, and rows in a segment at large sizes. Neither changes a rank.
RUNS = 256
SEGMENT_ROWS = 4_000_000


def ranked(rows: DataFrame, order: Sequence[str], segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with their exact ``rank`` (1, 2, 3 ...) by the columns ``order``, by regular sampling.

    ``order`` names bigint columns without NULLs whose values together are unique. ``rows`` should be stored, since they are
    read several times. Each partition is sorted, and every n-th of its rows is a sample. The samples split all
    rows into segments of at most twice the mean size. Each segment is sorted by one task, and the
    sizes of those before it give its first rank. No task holds more, however many rows have the same score.
    """
    spark, order = rows.sparkSession, list(order)
    runs = rows.coalesce(RUNS)
    count = rows.count()
    segments = max(-(-count // segment_rows), int(spark.conf.get("spark.sql.shuffle.partitions")))
    every = max(1, count // (segments * RUNS))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    samples = runs.select(order).sortWithinPartitions(*order).withColumn("place", place).where(F.col("place") % every == every - 1)
    # one task numbers the samples: RUNS for each segment
    number = samples.select(*order, F.row_number().over(Window.orderBy(*order)).alias("number"), F.count("*").over(Window.partitionBy()).alias("all"))
    splitters = sorted(tuple(r)[:-2] for r in number.where(f"number % greatest(1, all div {segments}) = 0").collect())

    @F.udf("int", useArrow=True)
    def segment(*values: int) -> int:
        return bisect_left(splitters, values)

    placed = rows.withColumn("_segment", segment(*order))
    sizes = placed.groupBy("_segment").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("_segment")) - F.col("size")
    starts = sizes.select(F.col("_segment").alias("_at"), before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    numbered = placed.withColumn("_within", within).join(F.broadcast(starts), F.col("_segment") == F.col("_at"))
    return numbered.select(*rows.columns, (F.col("_before") + F.col("_within")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` per document; ``rank`` is NULL unless the document is drawn.

    Of the documents with ``least_words`` words or more, ``percent`` of a hundred are drawn, rounded down: those of
    the highest score, weight plus noise. Ties go to the smaller id, and documents without an id come last.
    Rows that repeat an id are ranked one by one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weighted(docs, gains, seed).withColumns(
        {"_low": -F.col("score"), "_id": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "_row": F.monotonically_increasing_id()}
    )
    scored = stored(scored)
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranks = ranked(able, ["_low", "_id", "_row"], segment_rows)
    ranks = ranks.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint"))
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranks.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


PERCENT, LEAST_WORDS, SEED = 5, 20, 42


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their weight for looking like the benchmark texts; 5% of them are drawn."""
    return resample(documents(spark, data_dir), read_parquet_table(spark, data_dir, "benchmark"), PERCENT, LEAST_WORDS, SEED)
