"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.llm.common import durable


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component_id`` for every node that an edge names: the smallest node it reaches.

    Each round hangs the neighbours of a node under its smallest neighbour, first the larger
    ones and then the smaller ones, until every component is a star. Minima are combined
    before the shuffle and the joins can split a hot node, so no node's neighbours meet in
    one task. The number of rounds grows with the logarithm of the graph. Edges with a NULL
    end and loops link nothing.
    """
    x, y = F.col(a), F.col(b)
    links = durable(
        edges.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = links.distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            links.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
        )
        links = durable(links)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(links.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
