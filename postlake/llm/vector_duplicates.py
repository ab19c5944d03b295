"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors are grouped around pivots, and each block of a group becomes a cover
tree: nested levels of centres whose radii halve from one level to the next.
Two trees are walked together.  A pair of nodes is left as soon as the distance
of its centres exceeds the threshold by more than both covering radii, as no
pair below it can then be near enough.  What remains is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import load, stored, with_arrow_columns
from postlake.llm.vectors import is_usable, matrix, usable_vectors
from postlake.operators.graph import connected_components

#: Vectors in a tree, and the most pivots to group by.
BLOCK, PIVOTS = 8192, 256
#: Distances that one step of a walk computes at once.
AT_ONCE = 4_000_000


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres among ``points`` no further than ``radius`` from any, and each point's centre."""
    centres: list[int] = []
    owner = np.full(len(points), -1)
    for at in range(0, len(points), 256):
        some = np.arange(at, min(at + 256, len(points)))
        if centres:
            gaps = _gaps(points[some], points[centres])
            nearest = gaps.argmin(axis=1)
            near = gaps[np.arange(len(some)), nearest] <= radius
            owner[some[near]] = nearest[near]
        rest = some[owner[some] < 0]
        close = _gaps(points[rest], points[rest]) <= radius
        for i, point in enumerate(rest):
            if owner[point] < 0:
                owner[rest[close[i] & (owner[rest] < 0)]] = len(centres)
                owner[point] = len(centres)
                centres.append(int(point))
    return np.array(centres, int), owner


class CoverTree:
    """Levels from single points up to one root.

    A level has ``points`` (its centres), ``radius`` (covering all points below)
    and ``children`` (of the next finer level).  Radii that merge hardly any
    nodes make no level of their own.
    """

    def __init__(self, vectors: np.ndarray, finest: float):
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.levels = [(np.arange(len(vectors)), np.zeros(len(vectors)), None)]
        radius = finest
        while len(self.levels[-1][0]) > 1:
            points, below, _ = self.levels[-1]
            # Skip radii at which a sample shows that few nodes would merge.
            sample = _gaps(self.units[points[:: -(-len(points) // 128)]], self.units[points])
            reach = float(np.quantile(np.partition(sample, 1, axis=1)[:, 1], 0.25))
            radius *= 2.0 ** max(0, math.ceil(math.log2(max(reach, radius) / radius)))
            centres, owner = cover(self.units[points], radius) if radius < 2 else (np.zeros(1, int), np.zeros(len(points), int))
            radius *= 2
            if len(centres) > 0.8 * len(points):
                continue
            own = self.units[points[centres]][owner]
            reach = np.sqrt(((self.units[points] - own) ** 2).sum(axis=1)) + below
            covering = np.zeros(len(centres))
            np.maximum.at(covering, owner, reach)
            order = np.argsort(owner, kind="stable")
            children = np.split(order, np.cumsum(np.bincount(owner, minlength=len(centres)))[:-1])
            self.levels.append((points[centres], covering, children))


def near_leaves(a: CoverTree, b: CoverTree, gap: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of points of ``a`` and of ``b`` that hold all pairs up to ``gap`` apart."""
    waiting = [(len(a.levels) - 1, np.zeros(1, int), len(b.levels) - 1, np.zeros(1, int))]
    while waiting:
        i, left, j, right = waiting.pop()
        if len(left) * len(right) > AT_ONCE:
            if len(left) >= len(right):
                waiting += [(i, half, j, right) for half in np.array_split(left, 2)]
            else:
                waiting += [(i, left, j, half) for half in np.array_split(right, 2)]
            continue
        if i == j == 0:
            yield left, right
            continue
        (points_a, radius_a, down_a), (points_b, radius_b, down_b) = a.levels[i], b.levels[j]
        gaps = _gaps(a.units[points_a[left]], b.units[points_b[right]])
        near = gaps <= gap + radius_a[left][:, None] + radius_b[right][None, :] + 1e-6
        left, right = left[near.any(axis=1)], right[near.any(axis=0)]
        if len(left):
            if i:
                i, left = i - 1, np.concatenate([down_a[n] for n in left])
            if j:
                j, right = j - 1, np.concatenate([down_b[n] for n in right])
            waiting.append((i, left, j, right))


def near_pairs(a: np.ndarray, b: np.ndarray, cosine: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of at least ``cosine``; for one block with itself, each pair once."""
    gap = math.sqrt(2 - 2 * cosine)
    tree_a = CoverTree(a, gap / 4)
    tree_b = tree_a if same else CoverTree(b, gap / 4)
    for left, right in near_leaves(tree_a, tree_b, gap):
        i, j = np.nonzero(tree_a.units[left] @ tree_b.units[right].T >= cosine - 1e-9)
        i, j = left[i], right[j]
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 100_000):
            x, y = i[at:at + 100_000], j[at:at + 100_000]
            exact = (a[x] * b[y]).sum(axis=1) / (np.linalg.norm(a[x], axis=1) * np.linalg.norm(b[y], axis=1))
            yield x[exact >= cosine], y[exact >= cosine]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids: each to the smallest it is connected to."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, label = at[:len(a)], at[len(a):], np.arange(len(ids))
    while True:
        least = np.minimum(label[left], label[right])
        if (label[left] == least).all() and (label[right] == least).all():
            break
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
    linked = label != np.arange(len(ids))
    return ids[linked], ids[label[linked]]


def link_vectors(rows: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other rows a row is linked with, and
    ``component_id`` is the smallest id it reaches over links, itself included;
    the row of that id is ``kept``.  Vectors that are null or zero or have null
    or non-finite components, and rows without an id, are linked with nothing.

    Equal vectors are one point with a number of copies, and a pair of blocks
    reports sums and a spanning set of links rather than its pairs, so a large
    group of duplicates stays small.
    """
    usable = usable_vectors(rows)
    points = stored(
        usable.groupBy("vector", "width").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"))
    )
    total = points.count()
    pivots_wanted = min(PIVOTS, max(1, total // (BLOCK // 2)))
    pivots = points.orderBy(F.xxhash64("point")).limit(pivots_wanted).select("width", "vector").collect()
    by_width: dict[int, np.ndarray] = {}
    for width in {r["width"] for r in pivots}:
        found = np.array([r["vector"] for r in pivots if r["width"] == width])
        by_width[width] = found / np.linalg.norm(found, axis=1, keepdims=True)

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            cells, gaps = np.zeros(batch.num_rows, np.int32), np.full(batch.num_rows, 2.0)
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                if width in by_width:
                    mine = np.flatnonzero(widths == width)
                    vectors = matrix(batch.column("vector").take(pa.array(mine)))
                    away = _gaps(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), by_width[width])
                    cells[mine], gaps[mine] = away.argmin(axis=1), away.min(axis=1)
            return [pa.array(cells), pa.array(gaps)]

        return compute

    celled = stored(with_arrow_columns(points, "cell int, away double", start))
    # One row for a cell, at most PIVOTS of them and one for each further width.
    cells = celled.groupBy("width", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect()
    gap, pairs = math.sqrt(2 - 2 * cosine), []
    for a in cells:
        for b in cells:
            if a["width"] == b["width"] and a["cell"] <= b["cell"]:
                units = by_width.get(a["width"])
                apart = 0.0 if units is None else float(_gaps(units[a["cell"]][None], units[b["cell"]][None])[0, 0])
                if apart <= gap + a["radius"] + b["radius"] + 1e-6:
                    pairs.append((a["width"], a["cell"], b["cell"], -(-a["n"] // BLOCK), -(-b["n"] // BLOCK)))
    spark = rows.sparkSession
    pairs = spark.createDataFrame(pairs, "width int, cell_a int, cell_b int, blocks_a int, blocks_b int")

    def side(own: str, other: str) -> DataFrame:
        """The points of one side of each pair of blocks."""
        block = F.pmod(F.xxhash64("point"), F.col(f"blocks_{own}")).cast("int")
        partners = F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other}") - 1))
        dealt = celled.withColumnRenamed("cell", f"cell_{own}").join(F.broadcast(pairs), ["width", f"cell_{own}"])
        return dealt.select(
            *[F.col(c).alias(c) for c in ("width", "cell_a", "cell_b", "point", "copies", "vector")],
            block.alias(f"block_{own}"),
            partners.alias(f"block_{other}"),
        ).where((F.col("cell_a") < F.col("cell_b")) | (F.col("block_a") <= F.col("block_b")))

    key = ["width", "cell_a", "cell_b", "block_a", "block_b"]

    def compare(names: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"point": [np.zeros(0, np.int64)], "other": [np.zeros(0, np.int64)], "links": [np.zeros(0, np.int64)]}
        if left.num_rows and right.num_rows:
            _, cell_a, cell_b, block_a, block_b = names
            same = cell_a == cell_b and block_a == block_b
            right = left if same else right
            ids_a, ids_b = left["point"].to_numpy(), right["point"].to_numpy()
            copies_a, copies_b = left["copies"].to_numpy(), right["copies"].to_numpy()
            links_a, links_b = np.zeros(len(ids_a)), np.zeros(len(ids_b))
            for i, j in near_pairs(matrix(left["vector"]), matrix(right["vector"]), cosine, same):
                links_a += np.bincount(i, copies_b[j], len(ids_a))
                links_b += np.bincount(j, copies_a[i], len(ids_b))
                linked, least = spanning_links(ids_a[i], ids_b[j])
                found["point"].append(linked)
                found["other"].append(least)
                found["links"].append(np.zeros(len(linked), np.int64))
            for ids, links in ((ids_a, links_a), (ids_b, links_b)):
                some = links > 0
                found["point"].append(ids[some])
                found["other"].append(ids[some])
                found["links"].append(links[some].astype(np.int64))
        return pa.table({k: np.concatenate(v) for k, v in found.items()})

    found = stored(
        side("a", "b").groupBy(*key).cogroup(side("b", "a").groupBy(*key))
        .applyInArrow(lambda names, a, b: compare(tuple(x.as_py() for x in names), a, b), "point long, other long, links long")
    )
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    edges = found.where("point != other").select(F.col("point").alias("src"), F.col("other").alias("dst"))
    components = connected_components(edges).select(F.col("node").alias("point"), "component")
    judged = (
        points.join(links, "point", "left")
        .join(components, "point", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "point").alias("component_id"),
        )
    )
    linked = usable.select("vec_id", "vector").join(judged, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(F.col("vec_id").isNull() | ~is_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").cast("long").alias("component_id"),
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near-duplicates at a cosine of 0.95, by number and component."""
    return link_vectors(load(spark, folder, "embeddings"))
