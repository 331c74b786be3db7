"""Token counts of whole texts for a SentencePiece BPE vocabulary.

Merges never cross from a word into the space after it, because no piece of the vocabulary does. So a text
falls into spaces-and-word parts that encode one by one. Parts that are whole pieces
are known beforehand to give one token and are only looked up; the library merges the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablediff.llm.common import byte_lengths, documents, slices

SPACE = "▁"  # what the vocabulary writes for a space
PART = re.compile(" +[^ ]*")
# Counts of merged words that a task remembers, about 100 bytes each.
REMEMBERED = 400_000


def whole_tokens(processor: SentencePieceProcessor) -> list[str]:
    """The words that encode as one token, found by encoding every piece of the vocabulary.

    Raises ValueError if words can't be encoded one by one with this vocabulary.
    """
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces) or processor.encode("a  b") != processor.encode("a") + processor.encode(" b"):
        raise ValueError("this vocabulary has pieces that join words or drops repeated spaces")
    words = sorted({p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and p[1] != SPACE})
    return [w for w, tokens in zip(words, processor.encode(words, num_threads=1)) if len(tokens) == 1]


class Counter:
    """Counts tokens and remembers the counts of words."""

    def __init__(self, processor: SentencePieceProcessor, whole: list[str]):
        self.processor = processor
        self.whole = dict.fromkeys(whole, 1)
        self.known = dict(self.whole)

    def parts(self, text: str) -> list[str]:
        """What follows the first space of every part; a text begins with a space of its own."""
        words = text.split(" ")
        if "" in words or SPACE in text:
            words = [p[1:] for p in PART.findall(" " + text.replace(SPACE, " "))] if text else []
        return words

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.parts(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        new = list(set().union(*parts).difference(self.known))
        self.known.update(zip(new, map(len, self.processor.encode(new, num_threads=1))))
        self.known[""] = 1  # a space that no word follows
        return [sum(map(self.known.__getitem__, p)) for p in parts]


def count_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` per row: UTF-8 bytes and tokens of the whole text.

    ``model`` is the content of a SentencePiece model file. Counts equal the library's, without
    begin or end tokens. A NULL or empty text has none.
    """
    whole = whole_tokens(SentencePieceProcessor(model_proto=model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(SentencePieceProcessor(model_proto=model), whole)
        for part in slices(batches, "t"):
            counts = counter.count([t or "" for t in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(byte_lengths(part.column(1))), pa.array(np.array(counts, dtype=np.int64))],
                ["k", "n_bytes", "n_tokens"],
            )

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(run, "k bigint, n_bytes bigint, n_tokens bigint").withColumnRenamed("k", key)


TOKEN_LIMIT = 4096


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document for the 32,000-piece vocabulary, and whether they exceed 4,096.

    The vocabulary is read from ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counts = count_tokens(documents(spark, data_dir), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
