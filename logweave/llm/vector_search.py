"""Exact search for the highest inner products with ball trees.

Vectors are dealt into shards that fit a task, and each shard is a tree of balls: a node
knows the centre of its vectors and the radius around it. No vector in a ball has a
higher inner product with a query than centre times query plus radius times the query's
length. A block of queries visits the balls of a shard in the order of that bound and
skips those that cannot beat a query's current k-th best score.

Queries first search one shard each. The k-th score found there is shared with all other
shards, which return only what reaches it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.sources.tables import read_table

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 1024, 128
K = 20
#: The score of a row that isn't there.
NONE = np.int64(-(2**63))
#: Components of vectors lie at most so far from 0; doubles hold all whole numbers up to it.
FURTHEST = 2**53


class BallTree:
    """Rows of a matrix, split again and again along the line between two distant rows."""

    def __init__(self, rows: np.ndarray):
        self.order = np.arange(len(rows))
        self.nodes: list[tuple[np.ndarray, float, int, int, int]] = []  # centre, radius, rows from, to, second child
        self._split(rows, 0, len(rows))
        self.rows = rows[self.order]

    def _split(self, rows: np.ndarray, start: int, end: int) -> int:
        own = rows[self.order[start:end]]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        me = len(self.nodes)
        self.nodes.append((centre, float(away.max()), start, end, -1))
        if end - start > LEAF_ROWS and away.max() > 0:
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(own @ (other - one), half)]
            self._split(rows, start, start + half)
            self.nodes[me] = (*self.nodes[me][:4], self._split(rows, start + half, end))
        return me

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` rows for each query but the one with its own id,
        ties to the smaller id. Scores below ``floor`` may be missing (as ``NONE``)."""
        ids = ids[self.order]
        best = np.full((len(queries), k), NONE)
        who = np.full((len(queries), k), np.iinfo(np.int64).max)
        floor = floor.copy()
        length = np.sqrt((queries**2).sum(axis=1))

        def bound(node: int) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            high = queries @ centre + radius * length
            return high + 1e-9 * (length * (np.sqrt(centre @ centre) + radius) + 1)  # rounding must not hide a row

        todo = [(-np.inf, 0, bound(0))]
        while todo:
            _, node, high = heapq.heappop(todo)
            open_ = np.flatnonzero(high >= floor)
            if not len(open_):
                continue
            _, _, start, end, second = self.nodes[node]
            if second >= 0:
                for child in (node + 1, second):
                    high = bound(child)
                    heapq.heappush(todo, (-float((high - np.maximum(floor, -FURTHEST))[open_].max()), child, high))
                continue
            scores = _products(queries[open_], self.rows[start:end])
            scores[own[open_][:, None] == ids[start:end]] = NONE
            scores = np.hstack([best[open_], scores])
            names = np.hstack([who[open_], np.broadcast_to(ids[start:end], (len(open_), end - start))])
            top = np.lexsort((names, ~scores))[:, :k]
            best[open_] = np.take_along_axis(scores, top, 1)
            who[open_] = np.take_along_axis(names, top, 1)
            floor[open_] = np.maximum(floor[open_], best[open_, -1])
        return best, who


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits count as the furthest
    that fit."""
    products = queries @ rows.T
    longest = np.sqrt((queries**2).sum(axis=1).max() * (rows**2).sum(axis=1).max())
    if longest < 2**53:  # every partial sum is a whole number that a double holds
        return products.astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
    return np.clip(whole(queries) @ whole(rows).T, int(NONE) + 1, 2**63 - 1).astype(np.int64)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float64)


def _searched(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        own = queries["query_id"].to_numpy()
        floor = queries["floor"].to_numpy()
        scores, ids = BallTree(_matrix(rows["vector"])).search(_matrix(queries["vector"]), rows["id"].to_numpy(), own, k, floor)
        found = (scores > NONE) & (scores >= floor[:, None])
        return pa.table({"query_id": np.repeat(own, found.sum(axis=1)), "id": ids[found], "score": scores[found]})

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = K, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query``
    selects, without the row itself: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    ``vector_col`` holds arrays of whole numbers, so scores are exact; components beyond 2^53
    and scores beyond 64 bits count as the furthest that fit. Ties go to the smaller id; with fewer than ``k`` other rows, all are returned.
    Rows whose id or vector is null, empty or has a null in it take no part, nor do
    vectors of another length than most. Ids are unique."""
    vector = F.col(vector_col)
    near = lambda x: F.greatest(F.least(x, F.lit(FURTHEST)), F.lit(-FURTHEST))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()))
    rows = staged(rows.select(F.col(id_col).cast("long").alias("id"), F.transform(vector, near).cast("array<bigint>").alias("vector"), is_query.alias("asks")), "search-vectors")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (width.width if width else 0))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-rows.where("asks").count() // QUERY_ROWS))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector", block.alias("block"), F.pmod(block, F.lit(shards)).alias("home"))
    queries = staged(queries, "search-queries")
    everywhere = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    stored = rows.select("id", "vector", shard.alias("shard"), everywhere(blocks, "block"))
    meet = lambda asked, held: asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInArrow(_searched(k), "query_id long, id long, score long")

    # Every block searches its home shard, then the others from the k-th score on.
    at_home = F.col("shard") == F.pmod("block", F.lit(shards))
    none = F.lit(int(NONE) + 1).cast("long")
    first = staged(meet(queries.withColumns({"shard": F.col("home"), "floor": none}), stored.where(at_home)), "search-home")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(none).alias("floor"))
    asked = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", none))
    rest = meet(asked.select("*", everywhere(shards, "shard")).where("shard != home"), stored.where(~at_home))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return first.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def vector_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twentieth embedding against all others, in steps of 1/64."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.when(finite(x), F.floor(x.cast("double") * 64)))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
