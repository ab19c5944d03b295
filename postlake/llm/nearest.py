"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected onto random directions, one number each, and sorted
along each of them.  A query opens a window around its own number in every
sorted array and counts how often it meets a vector.  Vectors met often enough
are compared exactly.  The windows widen (as if hashing anew with a larger
radius) until the neighbours found are closer than the radius.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import load
from postlake.llm.vectors import matrix, usable_vectors

#: Directions, and the share of them that must meet a vector at distance up to
#: the radius; on average 68 % do, so that fewer than 1 in 100 such vectors is missed.
DIRECTIONS, SHARE = 64, 0.54
#: How much the windows widen from one round to the next.
WIDEN = 1.25
#: Vectors, and queries, that one task holds at a time.
BLOCK = 8192


class ProjectedBlock:
    """Vectors with their sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
        projected = vectors @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected, self.order.T, axis=0).T.copy()
        spread = np.sqrt(np.mean(np.var(vectors, axis=0)) * vectors.shape[1])
        self.first_radius = max(float(spread) / 8, 1e-9)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, without the query's own id."""
        at = query @ self.directions
        low = [int(np.searchsorted(s, x)) for s, x in zip(self.sorted, at, strict=True)]
        high = list(low)
        met, distance = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), np.inf)
        unseen, radius = self.ids != query_id, self.first_radius
        while unseen.any():
            fresh = []
            for j, (order, along, x) in enumerate(zip(self.order, self.sorted, at, strict=True)):
                first, last = np.searchsorted(along, (x - radius, x + radius))
                first, last = min(int(first), low[j]), max(int(last), high[j])
                fresh += [order[first:low[j]], order[high[j]:last]]
                low[j], high[j] = first, last
            met += np.bincount(np.concatenate(fresh), minlength=len(met))
            near = np.flatnonzero(unseen & (met >= SHARE * DIRECTIONS))
            distance[near] = np.sqrt(((self.vectors[near] - query) ** 2).sum(axis=1))
            unseen[near] = False
            if np.count_nonzero(distance <= radius) >= k:
                break
            radius *= WIDEN
        found = np.flatnonzero(np.isfinite(distance))
        best = found[np.lexsort((self.ids[found], distance[found]))[:k]]
        return self.ids[best], distance[best]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors by Euclidean distance.

    Both tables have ``vec_id, embedding``.  A query doesn't find vectors of its
    own id.  Nearest come first, ties by the smaller id; with fewer than ``k``
    vectors a query gets all.  Null and zero vectors, those with null or
    non-finite components and rows without an id take no part.  Of queries that
    share an id the smallest vector counts.

    Blocks of queries meet blocks of vectors, so a task's memory is bounded
    however large either table grows.
    """
    data = usable_vectors(vectors)
    asked = usable_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.min("width").alias("width"))
    blocks, groups = (max(1, math.ceil(df.count() / BLOCK)) for df in (data, asked))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            "width",
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other),
        )

    def search(asked: pa.Table, data: pa.Table) -> pa.Table:
        rows = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and data.num_rows:
            block = ProjectedBlock(data["vec_id"].to_numpy(), matrix(data["vector"]))
            for query_id, query in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"]), strict=True):
                ids, distances = block.search(query_id, query, k)
                rows["query_id"] += [query_id] * len(ids)
                rows["vec_id"] += ids.tolist()
                rows["score"] += distances.tolist()
        return pa.table(rows, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    key = ["width", "data_block", "query_block"]
    found = (
        dealt(asked, "query_block", groups, "data_block", blocks)
        .groupBy(*key)
        .cogroup(dealt(data, "data_block", blocks, "query_block", groups).groupBy(*key))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = load(spark, folder, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)
