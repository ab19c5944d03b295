"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

A hard negative looks much like its anchor but carries another label.  Too close
a one is often a wrong label, so negatives must score within a window below the
anchor's own positives.

Vectors are compared by integer inner products.  A block of candidates is sorted
along each dimension.  An anchor reads all these lists in step, from their high
end where its own component is positive and from their low end where it is
negative, and scores the candidates it meets.  What stands at the current depth
bounds the score of all candidates not met yet, so reading stops as soon as that
bound is lower than the last score needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.common import load, stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components of candidates, and of anchors, that one task holds at a time.
BLOCK = 2**19
#: Candidates read from each list at first; the depth doubles from there.
FIRST_DEPTH = 64
ANY = np.iinfo(np.int64)


class SortedLists:
    """Candidates sorted along each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.along = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple]:
        """For each window from ``low`` to ``high``: ids and scores of its ``k`` best candidates, ties by the smaller id.

        Only candidates marked in ``wanted`` count.
        """
        n, depth = len(self.ids), 0
        down, left = anchor >= 0, wanted.copy()
        found, scores = [], np.empty(0, np.int64)
        while depth < n:
            last, depth = depth, min(n, 2 * depth or FIRST_DEPTH)
            met = np.zeros(n, bool)
            met[self.order[down, n - depth:n - last]] = True
            met[self.order[~down, last:depth]] = True
            fresh = np.flatnonzero(met & left)
            left[fresh] = False
            found.append(fresh)
            scores = np.concatenate([scores, self.vectors[fresh] @ anchor])
            bound = anchor[down] @ self.along[down, n - depth] + anchor[~down] @ self.along[~down, depth - 1]
            if all(
                bound < a or np.count_nonzero((scores > bound) & (scores >= a) & (scores <= b)) >= k
                for a, b in zip(low, high, strict=True)
            ):
                break
        ids, result = self.ids[np.concatenate(found)], []
        for a, b in zip(low, high, strict=True):
            inside = np.flatnonzero((scores >= a) & (scores <= b))
            if len(inside) > k:
                least = np.partition(scores[inside], -k)[-k]
                inside = inside[scores[inside] >= least]
            inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            result.append((ids[inside], scores[inside]))
        return result


def _integers(rows: DataFrame) -> DataFrame:
    """``vec_id, label, x, width`` of the rows that take part."""
    vector = F.col("embedding")
    # So that neither a score nor 100 times one exceeds a long.
    most = F.sqrt(F.lit(2.0**56) / F.size(vector)) / SCALE
    fits = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < most), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"),
        F.size(vector).alias("width"),
    )


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, positive_id, positive_score, place, vec_id, score``: the best ``k`` rows in each of the anchors' ``windows``.

    Blocks of anchors meet blocks of rows, so a task's memory is bounded however
    large either table or a label grows.  Each block gives at most ``k`` rows for
    a window, and the best of those are the best of all.
    """
    blocks, groups = (F.lit(df.agg(F.ceil(F.sum("width") / BLOCK)).first()[0] or 1) for df in (rows, anchors))

    def dealt(df: DataFrame, own: str, n: Column, other: str, m: Column) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0).cast("long"), m - 1))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), n)).withColumn(other, each)

    schema = pa.schema(
        [(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "place", "vec_id", "score")]
    )

    def search(asked: pa.Table, data: pa.Table) -> pa.Table:
        parts = []
        if asked.num_rows and data.num_rows:
            width = data["width"][0].as_py()
            vectors, anchors = (t["x"].combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (data, asked))
            lists = SortedLists(data["vec_id"].to_numpy(), data["label"].to_numpy(), vectors)
            for row, anchor in zip(asked.drop_columns("x").to_pylist(), anchors, strict=True):
                wanted = (lists.ids != row["vec_id"]) & ((lists.labels == row["label"]) == same_label)
                low, high = (np.array([w[end] for w in row["windows"]], np.int64) for end in ("low", "high"))
                for w, (ids, scores) in zip(row["windows"], lists.best(anchor, wanted, low, high, k), strict=True):
                    asked_for = [row["vec_id"], w["positive_id"], w["positive_score"], w["place"]]
                    same = [pa.array([v] * len(ids), pa.int64()) for v in asked_for]
                    parts.append(pa.table([*same, pa.array(ids), pa.array(scores)], schema=schema))
        return pa.concat_tables(parts) if parts else schema.empty_table()

    key = ["width", "data_block", "anchor_block"]
    found = (
        dealt(anchors, "anchor_block", groups, "data_block", blocks)
        .groupBy(*key)
        .cogroup(dealt(rows, "data_block", blocks, "anchor_block", groups).groupBy(*key))
        .applyInArrow(search, ", ".join(f"{name} long" for name in schema.names))
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _window(positive_id: Column, positive_score: Column, place: Column, low: Column, high: Column) -> Column:
    parts = {"positive_id": positive_id, "positive_score": positive_score, "place": place, "low": low, "high": high}
    return F.struct(*(value.cast("long").alias(name) for name, value in parts.items()))


def mine_hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id, label, embedding``; other columns are ignored.  An
    anchor's positives are the ``positives`` best rows of its label.  For each of
    them it gets the ``negatives`` best rows of other labels that score ``low`` to
    ``high`` percent of the positive.  Higher scores come first, ties by the
    smaller ``vec_id``; where there are fewer rows, it gets all.

    Rows with a null id, label or vector, an empty vector, or null or non-finite
    components take no part, nor do those with components so large (over 130,000 at
    64 dimensions) that scores could exceed a long.  Only vectors of one width are
    compared.  A row never meets an anchor of its own id; of anchors that share an
    id the smallest label and vector counts, while other rows that share an id
    count separately.  Positives with negative scores have no negatives.
    """
    data = _integers(rows)
    asked = stored(
        _integers(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "x", "width")).alias("row")).select("vec_id", "row.*")
    )
    whole = _window(F.lit(None), F.lit(None), F.lit(0), F.lit(ANY.min), F.lit(ANY.max))
    best = _best(asked.withColumn("windows", F.array(whole)), data, positives, same_label=True)
    score, percent = F.col("score"), lambda n: F.call_function("div", n, F.lit(100))
    windows = (
        best.where(score >= 0)
        .select(
            F.col("anchor_id").alias("vec_id"),
            _window(F.col("vec_id"), score, F.col("rank"), percent(score * low + 99), percent(score * high)).alias("window"),
        )
        .groupBy("vec_id")
        .agg(F.collect_list("window").alias("windows"))  # one for each positive
    )
    return _best(stored(asked.join(windows, "vec_id")), data, negatives, same_label=False).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def mined_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with every seventh label replaced by the next."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = load(spark, folder, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(rows.where(F.col("vec_id") % 100 == 0), rows)
