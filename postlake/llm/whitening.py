"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The singular vectors of the centred vectors C are the components of their
covariance.  The bidiagonalisation finds them from products of C and its
transpose with one vector at a time, so the rows stay where they are and only
vectors as wide as an embedding travel.  Each step multiplies C by the next right
vector, and the result by Cᵀ, in one pass over the rows.  Both families of vectors
are orthogonalised against all earlier ones.  The small bidiagonal matrix that
remains is decomposed at once.

Left vectors are as long as the table.  None is stored: each is C times a vector
as wide as an embedding, so any task can make its part anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import load, stored, with_arrow_columns

#: Entries are multiplied by this and rounded down.
SCALE = 256
#: Numbers in one packed block of rows.
BLOCK = 2**18
#: Bytes of blocks that one task reads, at least, where there are more tasks than cores.
PARTITION_BYTES = 2**26
#: Lengths below this share of the largest are rounding errors.
TINY = 1e-12
#: A component is found once its residual is below this share of the largest deviation.
SETTLED = 1e-14


@dataclass(frozen=True)
class Whitening:
    """What turns an integer vector x into its whitened components, (x - sums / n) @ directions."""

    n: int
    sums: np.ndarray
    #: Unit eigenvectors of the covariance over their deviations, one in each column; NaN without deviation.
    directions: np.ndarray
    #: The share of the total variance along each.
    explained: np.ndarray
    #: Largest absolute entry of the whitened rows' covariance minus the identity, as measured.
    identity_error: float | None


def _integers(rows: DataFrame) -> DataFrame:
    """``rows`` with ``x``, the integer vector; without those that have none."""
    fits = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 2**31 // SCALE), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("int"))
    return rows.where(fits & (F.size("embedding") > 0)).withColumn("x", x)


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` packed into binary blocks, which later passes read much faster than rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK // width)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                data = batch.column("x").slice(at, rows).flatten().to_numpy().astype(np.int32)
                yield pa.record_batch({"block": pa.array([data.tobytes()], pa.binary())})

    blocks = stored(vectors.mapInArrow(pack, "block binary"))
    size = blocks.agg(F.sum(F.length("block"))).first()[0]
    # Each pass starts a task for every partition, however little it holds.
    return blocks.coalesce(max(vectors.sparkSession.sparkContext.defaultParallelism, size // PARTITION_BYTES))


def _totals(blocks: DataFrame, width: int, share: Callable[[np.ndarray], np.ndarray], kind: str) -> DataFrame:
    """For each partition the sum of what ``share`` makes of its blocks, in ``total``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                part = share(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"total": [total.tolist()]})

    return blocks.mapInArrow(run, f"total array<{kind}>")


def _counted(blocks: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum."""
    parts = _totals(blocks, width, lambda b: np.append(len(b), b.sum(axis=0, dtype=np.int64)), "long")
    sums = parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    n, *sums = (r["sum"] for r in sorted(sums))
    return n, np.array(sums)


def _summed(blocks: DataFrame, width: int, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``share`` makes of each."""
    parts = _totals(blocks, width, share, "double").select(array_to_vector("total").alias("total"))
    return parts.agg(Summarizer.sum(F.col("total"))).first()[0].toArray()


def _apart(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the orthonormal columns ``others``; twice, for rounding."""
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector


def leading_directions(
    product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, float, np.ndarray]], width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of a matrix C with ``width`` columns, and their right vectors as columns.

    ``product(h, made)`` gives (C made)ᵀ C h, the squared length of C h, and Cᵀ C h.
    """
    random = np.random.default_rng(0)
    right = np.empty((width, 0))  # orthonormal vectors v
    made = np.empty((width, 0))  # the left ones are u = C made
    back = np.empty((width, 0))  # Cᵀ u
    bidiagonal = np.zeros((width, width + 1))
    v, beta = random.standard_normal(width), 0.0
    v /= np.linalg.norm(v)
    for step in range(width):
        right = np.column_stack([right, v])
        h = v - beta * made[:, -1] if step else v
        along, length, returned = product(h, made)
        alpha = np.sqrt(max(length - along @ along, 0.0))
        largest = max(alpha, np.abs(bidiagonal).max())
        if alpha > TINY * largest:
            u, onward = (h - made @ along) / alpha, (returned - back @ along) / alpha
        else:
            alpha, u, onward = 0.0, np.zeros(width), np.zeros(width)
        made, back = np.column_stack([made, u]), np.column_stack([back, onward])
        bidiagonal[step, step] = alpha
        if step + 1 == width:
            break
        v = _apart(onward, right)
        beta = np.linalg.norm(v)
        if beta > TINY * largest:
            bidiagonal[step, step + 1] = beta
            left, values, _ = np.linalg.svd(bidiagonal[:step + 1, :step + 1])
            if step + 1 >= k and (beta * np.abs(left[-1, :k])).max() <= SETTLED * values[0]:
                break
        else:  # These vectors are a closed set: go on outside of it.
            v, beta = _apart(random.standard_normal(width), right), 0.0
        v /= np.linalg.norm(v)
    size = right.shape[1]
    _, values, turned = np.linalg.svd(bidiagonal[:size, :size])
    return values[:k], right @ turned[:k].T


def fit_whitening(rows: DataFrame, components: int = 4) -> Whitening | None:
    """The leading components of the distinct integer vectors of ``rows``; None if there are none.

    Only vectors of the most frequent width count (the smaller one of equals).
    Reads the rows once, and packed copies of the distinct vectors up to once for
    each of their dimensions.
    """
    data = _integers(rows).select("x")
    widths = data.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return None
    width = widths["width"]
    blocks = _blocks(data.where(F.size("x") == width).distinct(), width)
    n, sums = _counted(blocks, width)
    mean = sums / n

    def product(h: np.ndarray, made: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        def share(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            w = centred @ h
            return np.concatenate([(centred @ made).T @ w, [w @ w], w @ centred])

        total, known = _summed(blocks, width, share), made.shape[1]
        return total[:known], total[known], total[known + 1:]

    k = min(components, width)
    values, directions = leading_directions(product, width, k)
    deviations = np.where(values > TINY * max(values[0], 1.0), values, np.nan) / np.sqrt(n)
    directions = directions / deviations

    def measured(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        whitened = centred @ directions
        return np.concatenate([[(centred**2).sum()], whitened.sum(axis=0), (whitened.T @ whitened).ravel()])

    total = _summed(blocks, width, measured) / n
    middle, covariance = total[1:k + 1], total[k + 1:].reshape(k, k)
    error = np.abs(covariance - np.outer(middle, middle) - np.eye(k))
    explained = np.nan_to_num(deviations**2) / (total[0] or 1.0)
    return Whitening(n, sums, directions, explained, None if np.isnan(error).all() else float(np.nanmax(error)))


def whiten(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """``rows`` with ``deviation`` and ``whitened``, the values of their ``embedding`` along each component.

    ``deviation`` is the sum over dimensions of (n x - sums)², null if it exceeds a
    long.  A component along which the fitted vectors don't differ gives null.  Rows
    whose vector is null or empty, holds null or non-finite entries or ones beyond
    eight million, or has another width than the fitted ones are left out.  Input
    columns called ``x``, ``deviation`` or ``whitened`` are replaced.
    """
    n, sums, directions = whitening.n, whitening.sums, whitening.directions

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            x = batch.column("x").flatten().to_numpy().astype(np.int64).reshape(-1, len(sums))
            away = n * x - sums
            large = (away.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
            whitened = ((x - sums / n) @ directions).ravel()
            ends = np.arange(len(x) + 1, dtype=np.int32) * directions.shape[1]
            return [
                pa.array((away**2).sum(axis=1), mask=large),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened, from_pandas=True)),
            ]

        return compute

    data = _integers(rows).where(F.size("x") == len(sums))
    return with_arrow_columns(data, "deviation long, whitened array<double>", start)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the first four components, with figures of the fit."""
    rows = load(spark, folder, "embeddings").select("vec_id", "embedding")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whitening = fit_whitening(rows)
    if whitening is None:
        return spark.createDataFrame([], schema)
    place = F.col("pos")
    return whiten(rows, whitening).select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (place + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.element_at(F.lit(whitening.explained.tolist()), place + 1).alias("explained"),
        F.lit(whitening.identity_error).cast("double").alias("identity_error"),
    )
