"""Ordinal quality classifier on hashed text.

A cumulative-link model gives each text one score from hashed words and word
shapes, and ordered thresholds on it give the probability of every grade.  Junk
and abuse thus share one set of weights with the grades between them, and the
selection may ask for an expected grade or for the probability of reaching one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import load, with_arrow_columns

WORDS, SHAPES = 1 << 18, 256
#: Shares are small numbers; scaled up they learn as fast as words do.
SHAPE_SCALE = 10.0
#: Weight below which a word's effect on the loss isn't worth keeping (an L1 penalty).
PENALTY = 1e-3
#: Words whose features a task remembers before it starts over.
REMEMBERED = 1_000_000


@dataclass
class OrdinalModel:
    """Weights of distinct words and of word shapes' shares, and the grades' thresholds."""

    words: np.ndarray
    shapes: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """A row for each score: the probabilities of grade 1 or more, 2 or more, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.asarray(score)[:, None], -50, 50)))


def word_buckets(word: str) -> tuple[int, int]:
    """Buckets of the word without case and outer punctuation, and of its first four letters,
    which the inflected and derived forms of a word share."""
    bare = word.lower().strip(".,;:!?#$%&*|\"'()")
    return zlib.crc32(bare.encode()) % WORDS, zlib.crc32(f"^{bare[:4]}".encode()) % WORDS


def shape_bucket(word: str) -> int:
    """A word's shape: its case and the character it ends with, if that is no letter."""
    case = "A" if len(word) > 1 and word.isupper() else "a"
    return zlib.crc32((case + ("" if word[-1].isalpha() else word[-1])).encode()) % SHAPES


class Remembering(dict):
    """Values of ``compute`` by word."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, word):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def _features(docs: DataFrame) -> DataFrame:
    """``docs`` with the buckets of its distinct words and the share of each shape."""

    def start():
        buckets, shape = Remembering(word_buckets), Remembering(shape_bucket)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found, shares = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").split()
                found.append(np.array([b for w in set(words) for b in buckets[w]], np.int32))
                counts = np.bincount([shape[w] for w in words] or [0], minlength=SHAPES)
                shares.append((counts / max(1, len(words))).astype(np.float32))
            return [pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]

        return compute

    return with_arrow_columns(docs, "word_buckets array<int>, shape_shares array<float>", start)


def fit(
    graded: DataFrame, grades: int, most: int = 8000, fewest: int = 10, rounds: int = 150, seed: int = 0
) -> OrdinalModel:
    """Fit the model to ``graded`` (``doc_id, text, grade`` from 0 to ``grades - 1``).

    At most about ``most`` rows, drawn by a hash of their ids, go to the driver
    as features; all other work of the classifier covers every document.  Words
    seen in under ``fewest`` of those rows say little about others and get no
    weight.  Rows without a grade are left out.  Without any row the model gives all texts
    the best grade.
    """
    graded = graded.where(F.col("grade").isNotNull())
    share = min(1.0, most / max(1, graded.count()))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) < share * 2.0**53
    rows = _features(graded.where(drawn).select("text", "grade")).select("grade", "word_buckets", "shape_shares")
    return _descend(rows.toArrow(), grades, fewest, rounds)


def _descend(rows: pa.Table, grades: int, fewest: int, rounds: int) -> OrdinalModel:
    """Minimise the model's log loss by Adam, dropping word weights that earn too little."""
    model = OrdinalModel(np.zeros(WORDS), np.zeros(SHAPES), np.arange(grades - 1.0) - 10)
    if not rows.num_rows:
        return model
    grade = rows["grade"].to_numpy().astype(int)
    buckets = rows["word_buckets"].combine_chunks()
    ids, lengths = buckets.flatten().to_numpy(), np.diff(buckets.offsets.to_numpy())
    owner = np.repeat(np.arange(len(grade)), lengths)
    known = np.bincount(ids, minlength=WORDS)[ids] >= fewest
    ids, owner = ids[known], owner[known]
    shapes = np.asarray(rows["shape_shares"].combine_chunks().flatten()).reshape(len(grade), SHAPES) * SHAPE_SCALE
    reached = np.cumsum(np.bincount(grade, minlength=grades)[::-1])[::-1][1:] / len(grade)
    start = -np.log(np.clip(reached, 1e-3, 1 - 1e-3) / (1 - np.clip(reached, 1e-3, 1 - 1e-3)))
    theta = np.concatenate([model.words, model.shapes, np.maximum.accumulate(start)])
    step, drift, scale = 0.1, np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        words, weights, cuts = theta[:WORDS], theta[WORDS:-(grades - 1)], theta[-(grades - 1):]
        score = np.bincount(owner, words[ids], len(grade)) + shapes @ weights
        edge = np.concatenate([[-1e9], cuts, [1e9]])
        with np.errstate(over="ignore"):
            low, high = (1 / (1 + np.exp(-(edge[grade + k] - score))) for k in (0, 1))
        # The log of P(grade) = high - low; its slopes in the score and in both cuts.
        mass = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / mass, low * (1 - low) / mass
        slope = up - down
        cut = np.array([down[grade == k + 1].sum() - up[grade == k].sum() for k in range(grades - 1)])
        gradient = np.concatenate([np.bincount(ids, slope[owner], WORDS), shapes.T @ slope, cut]) / len(grade)
        drift, scale = 0.9 * drift + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        pace = step / (np.sqrt(scale / (1 - 0.99**i)) + 1e-4)
        theta -= pace * drift / (1 - 0.9**i)
        theta[:WORDS] = np.sign(theta[:WORDS]) * np.maximum(np.abs(theta[:WORDS]) - PENALTY * pace[:WORDS], 0)
        theta[-(grades - 1):] = np.maximum.accumulate(theta[-(grades - 1):])
    return OrdinalModel(theta[:WORDS], theta[WORDS:-(grades - 1)] * SHAPE_SCALE, theta[-(grades - 1):])


def score_texts(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``grade_tails`` (grade 1 or more, 2 or more, ...).

    Whole texts count, whatever their length.  Null and empty texts have no
    words and get grade 0 for certain.  Columns of these names are replaced.
    """

    def start():
        word = Remembering(lambda w: sum(model.words[b] for b in word_buckets(w)))
        shape = Remembering(lambda w: model.shapes[shape_bucket(w)])

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            split = [(text or "").split() for text in batch.column("text").to_pylist()]
            score = [
                sum(map(word.__getitem__, set(words))) + sum(map(shape.__getitem__, words)) / max(1, len(words))
                for words in split
            ]
            tails = model.at_least(np.array(score)) * np.array([bool(words) for words in split])[:, None]
            return [pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))]

        return compute

    return with_arrow_columns(docs, "expected_grade double, grade_tails array<double>", start)


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, grade`` of the labelled documents: 0 junk, 1 abusive, 2 fit for training."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    known = labels.select("doc_id", grade.alias("grade"))
    return docs.select("doc_id", "text").join(known, "doc_id")


def rate_documents(docs: DataFrame, labels: DataFrame, least: float = 0.4) -> DataFrame:
    """``docs`` with its grades and ``selected``: likely enough fit for training."""
    scored = score_texts(docs, fit(graded_documents(docs, labels), grades=3))
    return scored.withColumn("selected", F.col("grade_tails")[1] >= least)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, tail probabilities and selection."""
    rated = rate_documents(load(spark, folder, "documents"), load(spark, folder, "labels"))
    return rated.select("doc_id", "expected_grade", "grade_tails", "selected")
