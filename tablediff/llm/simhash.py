"""Near-duplicate texts by SimHash, with candidates pruned by the pigeonring principle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import documents, durable, slices
from tablediff.llm.components import connected_components

BITS = 64
SEGMENTS = 8
SEED = 42
# shingles hashed at once, so that a very long text needs no more memory than a short one
RUN = 1 << 16


def text_simhash(text: bytes, words: int) -> int:
    """The SimHash of a UTF-8 text over its ``words``-word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words has one
    shingle, its whole word sequence; a text without words has fingerprint 0. A bit is set if
    it is set in more than half of the shingle hashes.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(parts))
    starts, ends = starts[: len(parts) - width + 1], ends[width - 1 :]
    on = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), RUN):
        bounds = zip(starts[i : i + RUN].tolist(), ends[i : i + RUN].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in bounds], dtype=">u8")
        on += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * on > len(starts)).tobytes(), "big", signed=True)


def simhashes(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` (bigint) of every row. A NULL text reads as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            prints = [text_simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in part.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], ["k", "fingerprint"])

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(run, "k bigint, fingerprint bigint").withColumnRenamed("k", key)


def ring_links(prints: DataFrame, max_bits: int = 2, segments: int = SEGMENTS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    The bits form a ring of ``segments`` equal segments. If two fingerprints differ in at
    most ``max_bits`` bits, then from some segment on, every chain of k segments differs in at
    most ``k * max_bits / segments`` bits. The first segments of that chain have a budget below
    one bit and so are equal: they are the join key. The longer chains are checked on
    the joined pairs in order, the last of them being the whole fingerprint.

    Large groups of near copies crowd into one key. With ``max_bits`` 2, members of a key that holds
    more fingerprints than a fingerprint has one-bit neighbours are linked through these
    neighbours instead: two fingerprints lie within two bits exactly if they share one. Then
    the result has a link to the smallest sharer, not every pair, and the work stays in
    proportion to the fingerprints.
    """
    if BITS % segments or not 0 <= max_bits < segments:
        raise ValueError("segments must divide 64 and exceed max_bits")
    width = BITS // segments
    exact = next(k for k in range(1, segments + 1) if (k + 1) * max_bits >= segments or k == segments)
    turned = [
        F.struct(F.lit(i).alias("at"), _turn(F.col("fingerprint"), i * width).alias("ring")) for i in range(segments)
    ]
    members = (
        prints.select("fingerprint")
        .select("fingerprint", F.explode(F.array(*turned)).alias("s"))
        .select("fingerprint", "s.ring", "s.at", F.shiftrightunsigned("s.ring", BITS - exact * width).alias("chain"))
    )
    key = ["at", "chain"]
    shared = members.groupBy(key).count().where("count > 1")
    members = durable(members.join(shared, key))
    few = members.where(F.col("count") <= BITS + 1) if max_bits == 2 else members
    left, right = few.alias("l"), few.alias("r")
    same = (F.col("l.at") == F.col("r.at")) & (F.col("l.chain") == F.col("r.chain"))
    for k in range(exact + 1, segments + 1):
        apart = F.col("l.ring").bitwiseXOR(F.col("r.ring"))
        chain = apart if k == segments else F.shiftrightunsigned(apart, BITS - k * width)
        same &= F.bit_count(chain) <= k * max_bits // segments
    pairs = left.join(right, same & (F.col("l.fingerprint") < F.col("r.fingerprint")))
    links = pairs.select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
    if max_bits == 2:
        crowded = members.where(F.col("count") > BITS + 1).select("fingerprint").distinct()
        links = links.union(_neighbour_links(crowded))
    return links.distinct()


def _turn(value, bits: int):
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits)) if bits else value


def _neighbour_links(prints: DataFrame) -> DataFrame:
    """Each fingerprint with the smallest one that shares a value at most one bit from both."""
    flips = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i)))
    near = prints.select("fingerprint", F.explode(flips).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    least = near.groupBy("value").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return near.join(least, "value").where("fingerprint != a").select("a", F.col("fingerprint").alias("b"))


def simhash_groups(
    docs: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, fingerprint, component_id`` per row: its SimHash and its near-duplicate group.

    Texts link if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest key reachable by links. Equal fingerprints are compared once. NULL and
    empty texts have fingerprint 0 and link like any other; a NULL key stays in the result and names
    no group unless all keys of the group are NULL. An empty table gives an empty result.
    """
    prints = durable(simhashes(docs, words, key, text))
    distinct = durable(prints.groupBy("fingerprint").agg(F.min(key).alias("least")))
    linked = connected_components(ring_links(distinct, max_bits), "a", "b")
    groups = distinct.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component_id", F.coalesce("component_id", "fingerprint"))
    least = groups.groupBy("component_id").agg(F.min("least").alias("smallest"))
    groups = groups.join(least, "component_id").select("fingerprint", F.col("smallest").alias("component_id"))
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    groups = simhash_groups(documents(spark, data_dir), words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat an id are copies of one document and one of them stays. A row without an
    id is kept.
    """
    groups = simhash_groups(docs, words=3, max_bits=2)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    unnamed = docs.where("doc_id IS NULL")
    kept = docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id"]).union(unnamed).select(docs.columns)
