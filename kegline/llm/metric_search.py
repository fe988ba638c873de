"""Exact top-k search by inner product with M-trees.

A metric tree needs distances. With one more component, which brings every
stored vector to the same length, the largest inner product is the smallest
Euclidean distance. Stored vectors are dealt to groups, and each group becomes
one tree of paged nodes: every entry keeps its distance to the parent's centre
and every inner entry a covering radius. A search opens the most promising node first and
skips entries by these stored numbers before computing any distance to them.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.session import ship_package

PAGE = 256
FANOUT = 16
PER_TREE = 16_384
PER_BLOCK = 1_024


@dataclass
class Node:
    """A page: centres (inner) or vectors (leaf) with their distances to this page's own centre."""

    entries: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None = None
    children: list[Node] | None = None


@dataclass
class Tree:
    """Integer vectors with ids in page order, and the pages above them."""

    ids: np.ndarray
    vectors: np.ndarray
    length: float
    root: Node


def lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component, so that all have ``length``."""
    rest = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def build(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Bulk-load a tree: split by the nearest of a few far-apart centres until a group fits a page."""
    vectors = vectors.astype(np.float64)
    length = float(np.sqrt((vectors**2).sum(axis=1).max(initial=0)))
    points = lengthened(vectors, length)

    def page(rows: np.ndarray, centre: np.ndarray) -> Node:
        if len(rows) <= PAGE:
            return Node(rows, np.linalg.norm(points[rows] - centre, axis=1))
        far = np.linalg.norm(points[rows] - centre, axis=1)
        pivots, nearest, owner = [], np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64)
        for k in range(FANOUT):
            pivot = points[rows[int(np.argmax(far if k == 0 else nearest))]]
            gap = np.linalg.norm(points[rows] - pivot, axis=1)
            owner[gap < nearest] = k
            nearest = np.minimum(nearest, gap)
            pivots.append(pivot)
        groups = [rows[owner == k] for k in range(FANOUT)]
        if max(map(len, groups)) > 0.9 * len(rows):  # equal or nearly equal vectors: any split is as good
            groups = np.array_split(rows, FANOUT)
        centres = [points[g].mean(axis=0) for g in groups if len(g)]
        groups = [g for g in groups if len(g)]
        radii = [np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centres, strict=True)]
        centres = np.array(centres)
        return Node(centres, np.linalg.norm(centres - centre, axis=1), np.array(radii), [page(g, c) for g, c in zip(groups, centres, strict=True)])

    return Tree(ids, vectors, length, page(np.arange(len(ids)), np.zeros(points.shape[1])))


def search(tree: Tree, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, id)`` but the query's own, ties to smaller ids."""
    query = query.astype(np.float64)
    size = float(query @ query)
    wide = np.append(query, 0.0)
    slack = 1e-6 * (1 + tree.length + np.sqrt(size))  # covers rounding of stored distances
    best: list[tuple[int, int]] = []
    limit = np.inf
    queue = [(0.0, 0, float(np.linalg.norm(wide)), tree.root)]
    made = 0
    while queue and queue[0][0] <= limit:
        _, _, to_centre, node = heapq.heappop(queue)
        radii = 0.0 if node.radii is None else node.radii
        near = np.flatnonzero(np.abs(to_centre - node.to_parent) - radii <= limit + slack)
        if node.children is None:
            rows = node.entries[near]
            scores = tree.vectors[rows] @ query
            if len(best) == k:
                close = scores >= best[-1][0]
                rows, scores = rows[close], scores[close]
            found = [(int(s), int(i)) for s, i in zip(scores, tree.ids[rows], strict=True) if i != own_id]
            best = heapq.nsmallest(k, best + found, key=lambda x: (-x[0], x[1]))
            if len(best) == k:
                limit = np.sqrt(max(0.0, size + tree.length**2 - 2 * best[-1][0])) + slack
        else:
            gaps = np.linalg.norm(node.entries[near] - wide, axis=1)
            for n, gap in zip(near.tolist(), gaps.tolist(), strict=True):
                bound = max(0.0, gap - float(node.radii[n]))
                if bound <= limit:
                    made += 1
                    heapq.heappush(queue, (bound, made, gap, node.children[n]))
    return best


def _groups(rows: DataFrame, count: int) -> DataFrame:
    """Rows dealt evenly by id, one packed table for each of ``count`` partitions."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            ids = np.concatenate([b.column("id").to_numpy() for b in held])
            vectors = np.concatenate([b.column("vector").flatten().to_numpy().reshape(b.num_rows, -1) for b in held])
            order = np.argsort(ids, kind="stable")
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((ids[order], vectors[order]))], pa.binary())], ["packed"])

    return rows.repartition(count, "id").mapInArrow(pack, "packed binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` (long) and ``vector``, an array of longs of one
    common length; scores must stay below 2**53. A query never finds its own id.
    Rows with null or unequally long vectors must be removed before. Fewer rows return when there are
    fewer vectors; an empty table on either side gives none. Every query block
    meets every tree, so the work grows with queries times vectors at most.
    """
    ship_package(vectors.sparkSession)
    trees = max(1, -(-vectors.count() // PER_TREE))
    blocks = max(1, -(-queries.count() // PER_BLOCK))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pickle.dumps(build(*pickle.loads(p))) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["tree"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                tree = pickle.loads(batch.column("tree")[n].as_py())
                ids, wanted = pickle.loads(batch.column("packed")[n].as_py())
                out = [(q, i, s) for q, v in zip(ids.tolist(), wanted, strict=True) for s, i in search(tree, v, q, k)]
                columns = zip(*out, strict=True) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    forest = _groups(vectors, trees).mapInArrow(index, "tree binary")
    asked = _groups(queries, blocks).withColumn("block", F.spark_partition_id())
    meetings = forest.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block")
    found = meetings.repartition(trees * blocks).mapInArrow(answer, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with each component scaled and rounded down; unusable vectors are left out.

    A vector is unusable when it is null or empty or holds a null, NaN or infinite component.
    """
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return rows.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False))).select(F.col(key).cast("long").alias("id"), whole.alias("vector"))
