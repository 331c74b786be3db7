"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablediff.llm.common import documents, durable, unused_name

WORD = r"[^\x20\x09-\x0D]+"
# Rows of one source and size class are dealt to this many groups, ranked one by one.
GROUPS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target, expected`` per source of ``source, size`` rows.

    Sources take ``weights`` in order of their names by code point, NULL last, and start over
    when the list ends. Together they get ``share`` times all sizes. No target exceeds ``most`` times its source's
    size; what is cut goes to the others by weight. All of that holds when every target is
    the smaller of its cap and ``level * weight``, for the one level that uses up the total.
    Needs ``share <= most``. ``expected`` is the copies each document is due.
    """
    if share > most:
        raise ValueError("share must not exceed most")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most))
    by_source = by_source.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (order % len(weights) + 1).cast("int"))
    ).withColumn("cap", cap)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    full = F.sum("cap").over(filling) - F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    # every source gives a lower bound of the level, the one where filling stops gives the level
    level = F.max("bound").over(everything)
    targets = by_source.withColumn("bound", (total - full) / open_weight).withColumn(
        "target", F.least("cap", level * F.col("weight"))
    )
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return targets.select("source", "source_size", "target", due.alias("expected"))


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    most: float,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``key, size, source_size, target, copies`` per document, for a mix near the targets.

    ``size`` is the number of words (NULL: 0) and the targets are those of :func:`source_targets`. The
    documents of a source line up by size, and each adds its expected copies to a running
    sum that starts at a random offset. A document is taken once for every whole number
    its step crosses. So no document is taken more than ``most`` times, rounded up, and long and short
    documents are taken alike. The same rows and ``seed`` give the same mix.

    The line is ranked in two steps, groups of documents and documents in a group, so that a
    source of any size spreads over many tasks. Rows that repeat a key are ranked one by one.
    """
    rows = durable(
        docs.select(
            F.col(key).cast("bigint").alias("id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    targets = source_targets(rows, weights, share, most)
    steps = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    placed = rows.withColumns({"step": steps, "part": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(GROUPS))})
    group = ["source", "step", "part"]
    counts = placed.groupBy(group).agg(F.count("*").alias("rows"))
    line = Window.partitionBy("source").orderBy("step", "part")
    counts = counts.withColumn("before", F.sum("rows").over(line) - F.col("rows"))
    counts = counts.join(targets, counts.source.eqNullSafe(targets.source)).select(
        counts.source.alias("s"), F.col("step").alias("t"), F.col("part").alias("p"), "before", "source_size", "target", "expected"
    )
    rank = F.row_number().over(Window.partitionBy(group).orderBy("size", "id")) - 1
    ranked = placed.withColumn("rank", rank)
    ranked = ranked.join(
        counts, ranked.source.eqNullSafe(counts.s) & (ranked.step == counts.t) & (ranked.part == counts.p)
    )
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    position = F.col("before") + F.col("rank")
    copies = F.floor(offset + (position + 1) * F.col("expected")) - F.floor(offset + position * F.col("expected"))
    return ranked.select(F.col("id").alias(key), "size", "source_size", "target", copies.cast("bigint").alias("copies"))


WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2.0


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from each document: sources weigh 5, 2, 1, 1.5 times the corpus."""
    mixed = mix(documents(spark, data_dir), WEIGHTS, SHARE, MOST)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the mix: each row as often as it is taken, which may be never.

    Rows that repeat an id are taken as often as all of them together on average, rounded up.
    """
    key, copies, copy = (unused_name(docs, name) for name in ("_taken_id", "_copies", "_copy"))
    taken = mix(docs, WEIGHTS, SHARE, MOST).groupBy("doc_id").agg(F.ceil(F.avg("copies")).cast("int").alias(copies))
    taken = taken.where(F.col(copies) > 0).withColumnRenamed("doc_id", key)
    rows = docs.join(taken, docs.doc_id.eqNullSafe(taken[key]))
    return rows.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)
