"""Document fingerprints from spot signatures.

A common word is a spot, and the words that carry content after it form its signature. Common words are everywhere in
prose but rare in menus and lists, so the signatures follow the text proper. Two texts
are as alike as their sets of signatures are by Jaccard.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import documents, durable, stored
from tablediff.llm.components import connected_components

# The most common words of English, German, French and Spanish.
COMMON = frozenset(
    """
    the of and to a in is that it for was on are with as be by at this from or an
    der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es
    le la les des du et un une en est que qui dans pour sur pas au par il
    el los las y una por con para se del al lo como su no
    """.split()
)
CHAIN = 2
# After so many words of one kind, common or not, the next ones make chains of their own.
RUN = 8
MOST_COMMON = 1000
# Different words that a task counts before it passes them on.
HELD_WORDS = 200_000
WORD = re.compile(r"\w+")


def signatures(text: str, common: frozenset[str] = COMMON, chain: int = CHAIN) -> frozenset[int]:
    """Hashes of each common word in ``text`` with the ``chain`` content words that follow it.

    At the start and in long runs without a common word, or of nothing else, each word makes a chain with
    the words next to it, so that lists and texts in rare languages have signatures all along too. A text shorter than a
    chain has one signature, the hash of the whole text.
    """
    words = WORD.findall(text.lower())
    content: list[str] = []
    spots = []
    found = set()
    digest = xxhash.xxh32_intdigest
    run, kind = RUN, None
    for i, word in enumerate(words):
        is_common = word in common
        if is_common:
            spots.append((word, len(content)))
        else:
            content.append(word)
        run = run + 1 if kind in (None, is_common) else 0
        kind = is_common
        if run > RUN and i + chain < len(words):
            found.add(digest(" ".join(words[i : i + chain + 1])))
    last = len(content) - chain
    found.update(digest(" ".join((word, *content[at : at + chain]))) for word, at in spots if at <= last)
    return frozenset(found or [digest(text)])


def common_words(docs: DataFrame) -> frozenset[str]:
    """The most frequent words of all texts, as many as make up a third of them, but at most ``MOST_COMMON``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(WORD.findall((text.as_py() or "").lower()))
                if len(seen) > HELD_WORDS:
                    yield out()
                    seen.clear()
        yield out()

    counts = stored(docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    left = (counts.agg(F.sum("n")).first()[0] or 0) / 3
    found = set()
    for word, n in counts.orderBy(F.desc("n"), "word").limit(MOST_COMMON).collect():
        if left <= 0:
            break
        found.add(word)
        left -= n
    return frozenset(found)


def likeness(a: frozenset[int], b: frozenset[int]) -> float:
    """Jaccard similarity of two signature sets."""
    shared = len(a & b)
    return shared / (len(a) + len(b) - shared)


def fingerprint(spots: frozenset[int]) -> str:
    """The sorted signatures, eight hexadecimal digits each."""
    return "".join(f"{s:08x}" for s in sorted(spots))


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much from the start of ``other``."""
    n = len(text) // 3
    return text[: len(text) - n] + other[:n]


FIELDS = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [f.split()[0] for f in FIELDS.split(", ")]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

# Documents that are put in order together, about, and the most ranges of ids that there are.
RANGE_ROWS = 1000
RANGES = 4000


def _compare(key: int | None, text: str, spots: frozenset[int], other: str, other_spots: frozenset[int], common: frozenset[str]) -> tuple:
    changed = edited(text, other)
    after = signatures(changed, common)
    digest = hashlib.sha256(changed.encode()).hexdigest()
    return key, len(text), digest, fingerprint(spots), fingerprint(after), likeness(spots, after), likeness(spots, other_spots)


def _in_order(batches: Iterator[pa.RecordBatch], common: frozenset[str]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it. A range ends with a row that is only looked at."""
    last = None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            out = []
            part = batch.slice(start, 500)
            for key, text, closing in zip(*(c.to_pylist() for c in part.columns)):
                if closing and last is None:
                    continue
                text = text or ""
                spots = signatures(text, common)
                if last is not None:
                    out.append(_compare(*last, text, spots, common))
                last = None if closing else (key, text, spots)
            columns = zip(*out) if out else [[]] * len(_NAMES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, next to that of an edited text and of the next document.

    ``docs`` has ``doc_id`` and ``text``. The next document is the one with the next smaller id, and after the
    last comes the first. The edited text ends with the start of the next one. A NULL text reads as empty, a
    NULL id comes last, and rows that share an id follow each other by text. Which words are common is counted over all texts.

    Ids fall into ranges of about as many documents each. Every range also gets the first document of the
    one after it, so that it can be compared by itself and the texts move once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    common = common_words(rows)
    count = rows.count()
    steps = min(RANGES, count // RANGE_ROWS) + 1
    shares = F.array(*(F.lit(i / steps) for i in range(1, steps)))
    bounds = rows.agg(F.percentile_approx("doc_id", shares, 20 * RANGES)).first()[0] if steps > 1 else []
    bounds = F.lit(sorted(set(bounds or []))).cast("array<bigint>")
    at = F.when(F.col("doc_id").isNull(), RANGES + 1).otherwise(F.size(F.filter(bounds, lambda b: b >= F.col("doc_id"))))
    rows = rows.withColumn("at", at)
    firsts = sorted((r["at"], r.first) for r in rows.groupBy("at").agg(F.max("doc_id").alias("first")).collect())
    closing = [(firsts[i - 1][0], first) for i, (_, first) in enumerate(firsts)]
    heads = F.broadcast(spark.createDataFrame(closing, "before int, first bigint"))
    heads = rows.join(heads, F.col("doc_id").eqNullSafe(F.col("first"))).select("doc_id", "text", F.col("before").alias("at"), F.lit(True).alias("closing"))
    line = rows.withColumn("closing", F.lit(False)).union(heads.select("doc_id", "text", "at", "closing"))
    line = line.repartition("at").sortWithinPartitions("at", "closing", F.col("doc_id").desc_nulls_last(), "text")
    return line.select("doc_id", "text", "closing").mapInArrow(lambda batches: _in_order(batches, common), FIELDS)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up against edits and other texts."""
    return compare_with_next(documents(spark, data_dir))


def similar_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, component_id``: groups of documents linked by a likeness of ``least`` or more.

    Sets can only be that alike if the smaller has at least ``least`` times the size of the larger, and if they share
    one of their rarest signatures. So each distinct set is filed under its rarest signatures
    and a partition of set sizes, and meets sets of its own and the next partition. A pair is compared in full only
    if its sizes allow the likeness. ``component_id`` is the smallest id reachable by links. Texts that are NULL count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = [sorted(signatures(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spots, pa.list_(pa.int64()))], ["doc_id", "spots"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, spots array<bigint>")
    rows = durable(rows)
    sets = durable(rows.groupBy("spots").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL"))
    each = sets.select("id", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    often = each.groupBy("spot").agg(F.count("*").alias("often"))
    ranked = each.join(often, "spot").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("often", "spot"))).alias("line"))
    prefix = F.slice("line", F.lit(1), F.col("n") - F.ceil(F.col("n") * least - 1e-9).cast("int") + 1)
    width = F.floor(F.log(F.col("n").cast("double")) / -math.log(least) + 1e-9).cast("int")
    filed = ranked.select("id", "n", width.alias("part"), F.explode(prefix).alias("s")).select("id", "n", "part", "s.spot")
    small = filed.select(F.col("id").alias("a"), F.col("n").alias("m"), F.explode(F.array("part", F.col("part") + 1)).alias("part"), "spot")
    fits = (F.col("m") < F.col("n")) | ((F.col("m") == F.col("n")) & (F.col("a") < F.col("id")))
    pairs = small.join(filed, ["part", "spot"]).where(fits & (F.col("m") >= F.col("n") * least - 1e-9)).select("a", F.col("id").alias("b")).distinct()
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("spots").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("spots").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    links = pairs.where(shared >= least * (F.size("x") + F.size("y") - shared) - 1e-9)
    groups = connected_components(links, "a", "b")
    named = sets.join(groups, "id", "left").select("spots", F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(named, "spots", "left").select("doc_id", "component_id")
