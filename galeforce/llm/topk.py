"""Exact top-k search by inner product, with one KD-tree per shard.

Vectors are dealt into shards of bounded size and queries into blocks of bounded size; each task has one
shard and one block. A tree halves its shard at the median of the widest dimension and keeps a tight box
around every node. No vector in a box can score higher than the box's best corner, so nodes are visited in
the order of that bound until it falls below the k-th score. A first pass over one shard gives each query
a k-th score that the search of all other shards starts from.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.session import shared_work_dir

SHARD_ROWS = 16_384
BLOCK_QUERIES = 2_048
LEAF_ROWS = 256
FOUND = "query long, query_id long, vec_id long, score double"


class Tree:
    """Median splits with tight boxes; every leaf is a slice of the reordered rows."""

    def __init__(self, points: np.ndarray, ids: np.ndarray) -> None:
        order, todo = np.arange(len(points)), [(0, len(points), -1)]
        low, high, first, spans, children = [], [], [], [], []
        while todo:
            start, end, parent = todo.pop()
            rows = order[start:end]
            node = len(low)
            low.append(points[rows].min(axis=0))
            high.append(points[rows].max(axis=0))
            first.append(ids[rows].min())
            spans.append((start, end))
            children.append([])
            if parent >= 0:
                children[parent].append(node)
            if end - start > LEAF_ROWS:
                middle = (end - start) // 2
                widest = np.argmax(high[-1] - low[-1])
                order[start:end] = rows[np.argpartition(points[rows, widest], middle)]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.points, self.ids = points[order], ids[order]
        self.low, self.high, self.first = np.array(low), np.array(high), first
        self.spans, self.children = spans, children

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest inner product that the node's box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """The k best (score, id) of at least ``floor``, but for the query's own id; ties to smaller ids."""
        best: list[tuple[float, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            bound = -bound
            if bound < floor:
                break
            if len(best) == k and bound == best[-1][0] and self.first[node] > best[-1][1]:
                continue
            for child in self.children[node]:
                if bounds[child] >= floor:
                    heapq.heappush(queue, (-bounds[child], child))
            if not self.children[node]:
                start, end = self.spans[node]
                scores = self.points[start:end] @ query
                near = np.flatnonzero((scores >= floor) & (self.ids[start:end] != own))
                if len(near):
                    near = near[np.lexsort((self.ids[start:end][near], -scores[near]))[:k]]
                    fresh = zip(scores[near].tolist(), self.ids[start:end][near].tolist(), strict=True)
                    best = sorted([*best, *fresh], key=lambda x: (-x[0], x[1]))[:k]
                    floor = max(floor, best[-1][0]) if len(best) == k else floor
        return best


def matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def search_cells(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each block of queries in the shard with which it shares dims, shard and block."""

    def run(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        if shard.num_rows and block.num_rows:
            tree, wanted = Tree(matrix(shard), shard.column("vec_id").to_numpy()), matrix(block)
            bounds = tree.bounds(wanted)
            names = zip(*(block.column(c).to_pylist() for c in ("query", "query_id", "floor")), strict=True)
            for i, (query, query_id, floor) in enumerate(names):
                rows += [(query, query_id, v, s) for s, v in tree.search(wanted[i], query_id, bounds[i], k, floor)]
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
        return pa.table(arrays, names=["query", "query_id", "vec_id", "score"])

    cell = ["dims", "shard", "block"]
    queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # both sides come from one table
    return vectors.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(run, FOUND)


def top_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products of each query.

    ``vectors`` has vec_id and vector (array of double); rows for which the SQL condition ``is_query``
    holds are queries, and all rows but those with the query's own id are candidates. Ties go to the
    smaller vec_id; a query with fewer candidates has fewer rows. Rows take no part if the id or vector
    is null or a component is null or not finite; only vectors of equal length are compared. Scores are
    exact while they are whole numbers below 2**53.
    """
    shared_work_dir(vectors.sparkSession)
    sound = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    rows = vectors.where(sound).select(
        "vec_id", "vector", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("row")
    )
    rows = rows.checkpoint()
    wanted = rows.where(is_query).select("dims", F.col("row").alias("query"), F.col("vec_id").alias("query_id"), "vector")
    shards, blocks = (max(1, -(-n // size)) for n, size in ((rows.count(), SHARD_ROWS), (wanted.count(), BLOCK_QUERIES)))

    candidates = rows.select("dims", "vec_id", "vector", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
    candidates = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))

    # The first pass needs one shard for each block only.
    home = F.pmod(F.col("block"), F.lit(shards)).cast("long")
    start = wanted.withColumn("floor", F.lit(float("-inf"))).withColumn("shard", home)
    first = search_cells(candidates.where(F.col("shard") == home), start, k).checkpoint()
    kth = first.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("kth"))
    rest = wanted.join(kth, "query", "left").withColumn("floor", F.coalesce("kth", F.lit(float("-inf")))).drop("kth")
    rest = rest.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    others = search_cells(candidates.where(F.col("shard") != home), rest.where(F.col("shard") != home), k)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(others).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
