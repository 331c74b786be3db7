"""Repeated passages across documents, found as paths of a De Bruijn graph over words.

A window of ``k`` consecutive words is an edge of the graph, between the nodes of its first
and last ``k - 1`` words. An edge that occurs in more than one document is repeated. Where
repeated edges follow each other in a document and in their first source alike, the path does not branch
there, and it compacts to one span with source coordinates.

Hashing every edge to every other would move far more than the text. So the edges are found in two
steps, as genome assemblers do. Every window is represented by an anchor, the smallest
hash among its shorter word sequences. Equal windows have equal anchors, and neighbouring windows mostly
share one. First the anchors that occur in several documents are found, then only their windows are compared.

Within a batch of texts, equal keys are resolved at once, and one row of each goes on. So a passage that a
third of all documents share sends one row per batch, not one per document, to the task of its key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tablediff.llm.common import IS_SPACE, documents, mix64, slices, unused_name, utf8, word_bounds

WINDOW = 13
# Anchors are sequences of this many words fewer than a window, so a window holds eight.
SHORTER = 7

# Text in which equal keys are resolved at once.
BATCH_BYTES = 2 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes, scrambled."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BYTE_BASE, dtype=np.uint64))
    terms = powers[within]
    within += np.repeat(starts, lengths)
    terms *= data[within].astype(np.uint64) + np.uint64(1)
    return mix64(np.add.reduceat(terms, firsts))


def _sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` words, in order."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        out = out * np.uint64(_WORD_BASE) + words[i : i + n]
    return mix64(out)


class _Windows:
    """All windows of a batch of texts: their text, position, anchor and hash."""

    def __init__(self, texts: pa.Array, k: int):
        data, offsets = utf8(texts)
        starts, ends, first = word_bounds(~IS_SPACE[data], offsets)
        self.words = _word_hashes(data, starts, ends)
        self.k = k
        counts = np.maximum(np.diff(first) - k + 1, 0)
        self.row = np.repeat(np.arange(len(counts)), counts)
        self.position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.at = self.position + np.repeat(first[:-1], counts)

    def anchors(self) -> np.ndarray:
        size = max(1, self.k - SHORTER)
        least = _sequence_hashes(self.words, size)
        reach = 1
        while reach < self.k - size + 1:
            step = min(reach, self.k - size + 1 - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        return least[self.at].view(np.int64)

    def hashes(self) -> np.ndarray:
        return _sequence_hashes(self.words, self.k)[self.at].view(np.int64)


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """For rows sorted by ``keys``, the index where each row's group begins."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _table(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _anchor_rows(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", BATCH_BYTES):
            windows = _Windows(part.column(1), k)
            anchor, doc = windows.anchors(), part.column(0).to_numpy()[windows.row]
            turn = np.ones(len(anchor), dtype=bool)
            turn[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            anchor, doc = anchor[turn], doc[turn]
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            group = _group_starts(anchor)
            once = _group_starts(anchor, doc) == np.arange(len(doc))
            several = np.zeros(len(doc), dtype=bool)
            several[group[doc != doc[group]]] = True
            first = group == np.arange(len(doc))
            # the first row of an anchor asks the other batches; the rest need no answer
            salt = np.where(first, 0, np.arange(len(doc)) + 1)
            yield _table({"anchor": anchor[once], "doc": doc[once], "salt": salt[once].astype(np.int32), "known": several[group][once]})

    return run


def _run_rows(k: int):
    """Runs of neighbouring windows that have one anchor and are all new in the batch, or all known.

    New windows ask for their first source and so carry their hashes to the task of their anchor. Known ones
    follow an earlier document of the batch and carry its coordinates.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", BATCH_BYTES):
            part = part.filter(part.column(2).is_valid())
            if not part.num_rows:
                continue
            windows = _Windows(part.column(1), k)
            anchor = windows.anchors()
            wanted = np.isin(anchor, part.column(2).flatten().to_numpy())
            anchor, edge = anchor[wanted], windows.hashes()[wanted]
            row, start = windows.row[wanted], windows.position[wanted]
            doc = part.column(0).to_numpy()[row]
            order = np.lexsort((start, doc, edge))
            first = np.empty(len(order), dtype=np.int64)
            first[order] = order[_group_starts(edge[order])]
            source, source_start = doc[first], start[first]
            known = source < doc
            breaks = np.ones(len(doc), dtype=bool)
            breaks[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1) | (anchor[1:] != anchor[:-1]) | (known[1:] != known[:-1])
            breaks[1:] |= known[1:] & ((source[1:] != source[:-1]) | (source_start[1:] != source_start[:-1] + 1))
            at = np.flatnonzero(breaks)
            n = np.diff(np.append(at, len(doc)))
            spread = mix64(doc[at].view(np.uint64) + start[at].astype(np.uint64) * np.uint64(_WORD_BASE)).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(known[at], 0, n))]).astype(np.int32)
            columns = {
                "key": pa.array(np.where(known[at], spread, anchor[at])),
                "doc": pa.array(doc[at]),
                "at": pa.array(start[at].astype(np.int32)),
                "n": pa.array(n.astype(np.int32)),
                "source": pa.array(source[at], mask=~known[at]),
                "source_start": pa.array(source_start[at].astype(np.int32), mask=~known[at]),
                "edges": pa.ListArray.from_arrays(ends, edge[~known]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def repeated_spans(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """``doc_id, start, words, source_id, source_start``: passages that an earlier document has.

    ``docs`` has ``doc_id`` and ``text``. Positions count words from 0. A span is a path of ``k``-word windows
    that start in one document with a smaller id too, at the same distance from each other, and leave no word between them out. Spans of one document
    may overlap. Every window that occurs in a document with a smaller id lies in a span.
    Rows with a NULL id or text have no spans; rows that share an id count as one document.
    """
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    anchors = named.mapInArrow(_anchor_rows(k), "anchor bigint, doc bigint, salt int, known boolean")
    same = Window.partitionBy("anchor", "salt")
    shared = anchors.withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)})
    # one row that knows of a second document is enough for its own document
    shared = shared.where("known OR low < high").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set("anchor").alias("anchors"))
    runs = texts.join(shared, "doc_id", "left").mapInArrow(
        _run_rows(k), "key bigint, doc bigint, at int, n int, source bigint, source_start int, edges array<bigint>"
    )
    edges = runs.repartition("key").select("key", "doc", "at", "n", "source", "source_start", F.posexplode_outer("edges").alias("i", "edge"))
    edges = edges.withColumn("start", F.col("at") + F.coalesce("i", F.lit(0)))
    first = F.min(F.struct("doc", "start")).over(Window.partitionBy("key", "edge"))
    edges = edges.withColumn("first", first).select(
        "key", "doc", "at", "start",
        F.when(F.col("edge").isNull(), F.col("n")).otherwise(1).alias("n"),
        F.coalesce("source", "first.doc").alias("source"),
        F.coalesce("source_start", "first.start").alias("source_start"),
    )
    # windows with one source and shift, less than k words apart, overlap to one passage
    near = F.floor((F.col("start") - F.col("at")) / k).alias("near")
    shift = (F.col("source_start") - F.col("start")).alias("shift")
    pieces = edges.where("source < doc").groupBy("key", "doc", "at", near, "source", shift)
    pieces = pieces.agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("n")).alias("stop"))
    path = Window.partitionBy("doc", "source", "shift").orderBy("start", "stop")
    begins = F.when(F.col("start") - F.lag("stop").over(path) < k, 0).otherwise(1)
    spans = pieces.repartition("doc").withColumn("begins", begins).withColumn("path", F.sum("begins").over(path))
    spans = spans.groupBy("doc", "source", "shift", "path").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return spans.select(
        F.col("doc").alias("doc_id"), "start", (F.col("stop") - F.col("start") + k - 1).alias("words"),
        F.col("source").alias("source_id"), (F.col("start") + F.col("shift")).alias("source_start"),
    )


def with_spans(docs: DataFrame, k: int = WINDOW, spans: str = "_spans") -> DataFrame:
    """``docs`` and a column ``spans``: the start and length of each repeated span, or NULL."""
    found = repeated_spans(docs, k).groupBy("doc_id").agg(F.collect_list(F.array("start", "words")).alias(spans))
    repeated = unused_name(docs, "_id")
    return docs.join(found.withColumnRenamed("doc_id", repeated), F.col("doc_id") == F.col(repeated), "left").drop(repeated)


def kept_words(text: str | None, spans) -> tuple[int, list[bytes]]:
    """The number of words in ``text`` and the words outside ``spans``."""
    words = (text or "").encode().split()
    if spans is None or not len(spans):
        return len(words), words
    keep = np.ones(len(words), dtype=bool)
    for start, n in spans:
        keep[start : start + n] = False
    return len(words), [w for w, k in zip(words, keep.tolist()) if k]


@F.pandas_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept_sha256", StringType()))
def _digest(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for t, s in zip(text, spans):
        n, kept = kept_words(t, s)
        rows.append((n, n - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])


@F.pandas_udf(StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([b" ".join(kept_words(t, s)[1]).decode() for t, s in zip(text, spans)], dtype=object)


def without_repeats(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """``docs`` with repeated spans cut from their texts.

    The kept words of a cut text are joined by single spaces and ``n_chars`` is its new length. Other
    texts stay as they are. A document of which nothing is left goes.
    """
    name = unused_name(docs, "_spans")
    whole = F.col(name).isNull()
    text: Column = F.when(whole, F.col("text")).otherwise(_cut("text", name))
    rows = with_spans(docs, k, name).withColumn("text", text).where(whole | (F.col("text") != ""))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(docs.columns)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the rest."""
    rows = with_spans(documents(spark, data_dir).select("doc_id", "text"))
    return rows.select("doc_id", _digest("text", "_spans").alias("d")).select("doc_id", "d.*")


def cut_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without passages of 13 words or more that an earlier document has."""
    return without_repeats(docs)
