"""Near-duplicate embeddings by dual traversal of cover trees.

On unit vectors, a cosine of at least c means a distance of at most ``sqrt(2 - 2c)``. A cover tree holds vectors in nested levels whose radii
halve from one to the next. Every node knows the true distance to its farthest vector. Two nodes farther apart
than both distances and the threshold hold no pair; two so close that even their farthest vectors are within
the threshold are linked as a whole. Only what is undecided descends to the next level.

The top level is spread over the cluster: vectors fall into blocks of bounded size around shared centers, and every pair of blocks that
can hold a pair of vectors is one piece of work. Vectors spread evenly in many dimensions leave few blocks to prune, so
the exact result then still compares most blocks of a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import durable
from tablediff.llm.components import connected_components
from tablediff.sources.tables import read_parquet_table

# Vectors in a block, about. A pair of blocks takes a few dozen MB.
BLOCK = 1000
# Centers of the top level, at most. All tasks get them, half a MB for 1,024 dimensions.
CENTERS = 512


class Level(NamedTuple):
    center: np.ndarray  # vector at the center of each node
    radius: np.ndarray  # distance from there to the node's farthest vector
    members: list[np.ndarray]
    children: list[np.ndarray]  # nodes of the next level


def cover_tree(vectors: np.ndarray) -> list[Level]:
    """Nested levels over unit ``vectors``: radii halve from 2 until every node holds one point."""
    levels = [_level(vectors, [(0, np.arange(len(vectors)))])]
    scale = 1.0
    while levels[-1].radius.any():
        above, nodes, children = levels[-1], [], []
        for center, radius, members in zip(above.center, above.radius, above.members):
            first = len(nodes)
            while len(members) and radius:
                apart = _distances(vectors[members], vectors[center : center + 1])[:, 0]
                near = apart <= scale
                near |= members == center
                nodes.append((center, members[near]))
                members = members[~near]
                center = members[0] if len(members) else center
            if not radius:
                nodes.append((center, members))
            children.append(np.arange(first, len(nodes)))
        levels[-1] = above._replace(children=children)
        levels.append(_level(vectors, nodes))
        scale /= 2
    return levels


def _level(vectors: np.ndarray, nodes: list[tuple[int, np.ndarray]]) -> Level:
    radius = [_distances(vectors[m], vectors[c : c + 1]).max() if len(m) > 1 else 0.0 for c, m in nodes]
    return Level(np.array([c for c, _ in nodes]), np.array(radius), [m for _, m in nodes], [])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def linked_nodes(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members of ``a`` and ``b`` that all link: every linked pair of vectors lies in one.

    Single vectors are decided by their cosine itself.
    """
    reach = np.sqrt(2 - 2 * cosine)
    slack = 1e-7  # rounding of small distances; undecided nodes go down to single vectors
    trees = cover_tree(a), cover_tree(b)
    left, right = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    depth = 0
    while len(left):
        x, y = (t[min(depth, len(t) - 1)] for t in trees)
        (rows, i), (columns, j) = np.unique(left, return_inverse=True), np.unique(right, return_inverse=True)
        dots = (a[x.center[rows]] @ b[y.center[columns]].T)[i, j]
        span = x.radius[left] + y.radius[right]
        apart = np.sqrt(np.maximum(2 - 2 * dots, 0))
        single = span == 0
        whole = np.where(single, dots >= cosine, apart + span < reach - slack)
        for p, q in zip(left[whole].tolist(), right[whole].tolist()):
            yield x.members[p], y.members[q]
        open_ = ~whole & ~single & (apart - span <= reach + slack)
        left, right = _descend(left[open_], right[open_], x.children, y.children)
        depth += 1


def _descend(left: np.ndarray, right: np.ndarray, x: list[np.ndarray], y: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the node pairs; a tree that has ended stays at its last level."""
    pairs = [(x[p] if x else np.array([p]), y[q] if y else np.array([q])) for p, q in zip(left.tolist(), right.tolist())]
    if not pairs:
        return left, right
    return np.concatenate([np.repeat(p, len(q)) for p, q in pairs]), np.concatenate([np.tile(q, len(p)) for p, q in pairs])


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # the largest component first, so that squares of huge or tiny numbers stay finite
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _link_blocks(cosine: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        side = group["side"].to_numpy()
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        vectors = _unit(group["embedding"].chunk(0))
        a = np.flatnonzero(side == 0)
        b = np.flatnonzero(side == 1) if side.any() else a
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for p, q in linked_nodes(vectors[a], vectors[b], cosine):
            p, q = a[p], b[q]
            links[p] += copies[q].sum()
            if b is not a:
                links[q] += copies[p].sum()
            top = find(p[0])
            for i in (*p.tolist(), *q.tolist()):
                root[find(i)] = top
        tops = np.array([find(i) for i in range(len(ids))])
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, tops, ids)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": least[tops][found]})

    return run


def _nearest(centers: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]):
    """Adds to each vector the closest center of its label, and the distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            cell, apart = np.full(len(group), -1), np.zeros(len(group))
            for key in set(group) & set(centers):
                rows = np.array([i for i, g in enumerate(group) if g == key])
                names, points = centers[key]
                distance = _distances(_unit(batch.column(4).take(pa.array(rows))), points)
                best = distance.argmin(axis=1)
                cell[rows], apart[rows] = names[best], distance[np.arange(len(rows)), best]
            columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(apart)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "apart"])

    return run


def _blocks(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors with their block, and the pairs of blocks that can hold a link.

    Blocks form around centers, the vectors with the smallest hashes; blocks that are still too large are
    split by a hash.
    """
    count = vectors.count()
    wanted = min(CENTERS, count // BLOCK)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).collect() if wanted else []
    centers: dict = {}
    for i, r in enumerate(chosen):
        centers.setdefault((r.label, r.size), []).append((i, r.embedding))
    points = {k: (np.array([i for i, _ in v]), _unit(pa.array([e for _, e in v], pa.list_(pa.float64())))) for k, v in centers.items()}
    schema = "label bigint, size int, id bigint, copies bigint, embedding array<double>, cell int, apart double"
    placed = durable(vectors.mapInArrow(_nearest(points), schema))
    cells = placed.groupBy("label", "size", "cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius"))
    cells = cells.withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
    rows = [(int(i), p.tolist()) for names, all_points in points.values() for i, p in zip(names, all_points)]
    named = vectors.sparkSession.createDataFrame(rows, "cell int, center array<double>")
    cells = durable(cells.join(named, "cell", "left"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    members = placed.join(cells.select("label", "size", "cell", "parts"), ["label", "size", "cell"])
    return members.select("label", "size", "cell", part, "id", "copies", "embedding"), cells


def _block_pairs(cells: DataFrame, cosine: float) -> DataFrame:
    blocks = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    a, b = blocks.alias("a"), blocks.alias("b")
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size"))
    order = F.struct("a.cell", "a.part") <= F.struct("b.cell", "b.part")
    squares = F.zip_with("a.center", "b.center", lambda x, y: (x - y) * (x - y))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x))
    reach = F.col("a.radius") + F.col("b.radius") + float(np.sqrt(2 - 2 * cosine)) + 1e-7
    near = F.coalesce(apart <= reach, F.lit(True))
    return a.join(b, same & order & near).select(
        "a.label", "a.size", F.struct("a.cell", "a.part").alias("first"), F.struct("b.cell", "b.part").alias("second")
    )


def embedding_links(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Two vectors link if their labels are equal and their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other vectors a vector links with. ``component_id`` is the smallest id it reaches by
    links. Vectors that are NULL, empty or all zero, or hold a NULL or a number that isn't finite, and those with a NULL label, link with
    nothing. So do vectors of different length. Equal vectors are compared once.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.withColumn("usable", usable)
    key = ["label", "embedding"]
    distinct = rows.where("usable").groupBy(key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = durable(distinct.select("label", F.size("embedding").alias("size"), "id", "copies", "embedding"))
    members, cells = _blocks(distinct)
    pairs = _block_pairs(cells, cosine)
    block = F.struct("cell", "part")
    sides = [("first", 0, F.lit(True)), ("second", 1, F.col("first") != F.col("second"))]
    work = [
        pairs.where(keep).join(members.withColumn(side, block), ["label", "size", side]).select(
            "label", "size", "first", "second", F.lit(n).alias("side"), "id", "copies", "embedding"
        )
        for side, n, keep in sides
    ]
    linked = work[0].union(work[1]).groupBy("label", "size", "first", "second").applyInArrow(_link_blocks(cosine), "id bigint, links bigint, root bigint")
    linked = durable(linked)
    groups = connected_components(linked, "id", "root")
    totals = linked.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    totals = distinct.select("label", "embedding", "id").join(totals, "id")
    named = rows.where("usable").join(totals, key).select(
        "vec_id", (F.col("links") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.93 within a label."""
    return embedding_links(read_parquet_table(spark, data_dir, "embeddings"), cosine=0.93)
