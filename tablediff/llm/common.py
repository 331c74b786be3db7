"""Shared helpers of the text operators: durable intermediate results and text batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tablediff.sources.tables import read_parquet_table

# Text worked on at once in a task. Temporary arrays take up to about 80 bytes per text byte.
SLICE_BYTES = 1 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "documents")


def shared_folder(spark: SparkSession) -> str:
    """Where the session keeps checkpoints; without such a setting, a folder in its warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints").rstrip("/")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder.

    Later steps read the stored rows, so losing an executor does not repeat the work before
    them.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new Parquet folder under the shared one and read back.

    Unlike a checkpoint it has a known size, so that Spark broadcasts it in a join only if it is small.
    """
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows whose ``text`` column holds about ``limit`` bytes.

    A single longer text makes a run of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(byte_lengths(column))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; NULL has none."""
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offset where each begins, plus the end.

    NULL reads as empty.
    """
    offsets = np.concatenate([[0], np.cumsum(byte_lengths(texts))])
    data = b"".join(t.as_buffer() for t in texts.cast(pa.large_binary()) if t.is_valid)
    return np.frombuffer(data, dtype=np.uint8), offsets


def word_bounds(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, and the first word index of each text.

    ``is_word`` flags the bytes of texts that begin at ``offsets``; a run ends with its text.
    """
    n = len(is_word)
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    before = np.empty(n, dtype=bool)
    if n:
        before[0], before[1:] = False, is_word[:-1]
    starts = np.flatnonzero(is_word & (~before | first[:n]))
    after = np.empty(n, dtype=bool)
    if n:
        after[-1], after[:-1] = False, is_word[1:]
    ends = np.flatnonzero(is_word & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


# space and the five control characters that separate words: tab, line feed, vertical tab,
# form feed, carriage return
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
