"""Exact search for the highest inner products with M-trees.

Vectors are dealt into shards of bounded size.  In each, a task builds an M-tree: pages
of near vectors under routing objects with covering radii and the distances to their
parents, and nodes of such pages above them.  Each query visits pages best first.  By
the triangle inequality, a stored radius or parent distance bounds all products below
it, so pages and vectors that can't enter the result are passed over unseen.

Queries are a stated set, far fewer than the vectors; they travel in blocks to every
shard, and each shard returns its best few for each query.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.tables import load

SHARD_ROWS = 8192
QUERY_ROWS = 2048
PAGE = 64


def _near(vectors: np.ndarray, size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Groups of up to `size` rows, each row with the nearest of some sampled centres."""
    out, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            out.append(rows)
            continue
        centres = vectors[rng.choice(rows, min(32, -(-len(rows) // size) + 1), replace=False)]
        distance = (centres ** 2).sum(axis=1) - 2 * vectors[rows] @ centres.T
        nearest = distance.argmin(axis=1)
        parts = [rows[nearest == k] for k in range(len(centres))]
        if max(map(len, parts)) == len(rows):  # equal vectors: any halves will do
            parts = np.array_split(rows, 2)
        open_ += [p for p in parts if len(p)]
    return out


class MTree:
    """Two levels of nodes over the rows of `vectors` (whole numbers as doubles)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rng = np.random.default_rng(len(vectors))
        self.norm = (vectors ** 2).sum(axis=1)
        self.pages = _near(vectors, PAGE, rng)
        self.centre = np.array([vectors[p].mean(axis=0) for p in self.pages])
        self.to_centre = [np.sqrt(((vectors[p] - c) ** 2).sum(axis=1)) for p, c in zip(self.pages, self.centre)]
        self.radius = np.array([d.max() for d in self.to_centre])
        self.longest = np.array([self.norm[p].max() for p in self.pages])
        self.nodes = _near(self.centre, PAGE, rng)
        self.top = np.array([self.centre[n].mean(axis=0) for n in self.nodes])
        self.to_top = [np.sqrt(((self.centre[n] - c) ** 2).sum(axis=1)) for n, c in zip(self.nodes, self.top)]
        self.top_radius = np.array([(d + self.radius[n]).max() for n, d in zip(self.nodes, self.to_top)])
        self.top_longest = np.array([self.longest[n].max() for n in self.nodes])

    @staticmethod
    def _bound(norm: float, longest, least_distance):
        """No product with a vector this long and this far is higher; rounding can't lower it."""
        return (norm + longest - np.maximum(least_distance, 0) ** 2) / 2 * (1 + 1e-9) + 1e-3

    def search(self, query: np.ndarray, own: int, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, -id) but for the query's own id."""
        norm, best = float(query @ query), []
        away = np.sqrt(((self.top - query) ** 2).sum(axis=1))
        queue = [(-b, 0, i, d) for i, (b, d) in enumerate(zip(self._bound(norm, self.top_longest, away - self.top_radius), away))]
        heapq.heapify(queue)
        while queue and (len(best) < k or -queue[0][0] >= best[0][0]):
            _, page, i, distance = heapq.heappop(queue)
            if not page:
                pages = self.nodes[i]
                # The distance to the parent bounds that to a page, before it is known.
                hopeful = self._bound(norm, self.longest[pages], np.abs(distance - self.to_top[i]) - self.radius[pages]) >= (best[0][0] if len(best) == k else -np.inf)
                pages = pages[hopeful]
                away = np.sqrt(((self.centre[pages] - query) ** 2).sum(axis=1))
                for entry in zip(-self._bound(norm, self.longest[pages], away - self.radius[pages]), [1] * len(pages), pages, away):
                    heapq.heappush(queue, entry)
                continue
            rows = self.pages[i]
            if len(best) == k:
                rows = rows[self._bound(norm, self.norm[rows], np.abs(distance - self.to_centre[i])) >= best[0][0]]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            for score, row in zip(scores, ids[rows]):
                if row != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -int(row)))
        return best


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(table.num_rows, -1)


def _searched(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def searched(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            tree, ids = MTree(_matrix(vectors)), vectors["id"].to_numpy()
            for own, query in zip(queries["id"].to_pylist(), _matrix(queries)):
                found += [(own, -row, score) for score, row in tree.search(query, own, ids, k)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], names=["query_id", "vec_id", "score"])
    return searched


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query, the k other rows with the highest inner product.

    `vectors` has id and vector (whole numbers whose products stay below 2**53).  Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller id, and fewer than k
    candidates are all returned.  Vectors of another length than a query's are no
    candidates for it.  Rows that are null, hold a null or have no id take no part.  Rows
    that share an id are candidates each, but not for their own id.
    """
    usable = vectors.select(F.col("id").cast("long").alias("id"), "vector").where(
        "id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").withColumn("length", F.size("vector"))
    usable = stored(usable, "vectors")
    shards = usable.count() // SHARD_ROWS + 1
    deal = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    queries = usable.where(is_query)
    blocks = queries.count() // QUERY_ROWS + 1
    # A shard is built once for each block of queries.
    placed = usable.withColumn("shard", deal).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    key = ["length", "shard", "block"]
    best = placed.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_searched(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector of `embeddings`, in steps of 1/256."""
    rows = load(spark, root, "embeddings").where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return highest_products(rows.select(F.col("vec_id").alias("id"), steps.alias("vector")), F.col("id") % 50 == 0)
