"""From raw documents to sampled token ids for training, in five stages.

Each stage takes the documents that the one before it kept, stored as Parquet,
and returns those to go on with.  All but the last return the columns of the
documents they get.  Columns beyond those of ``COLUMNS`` may have any names and
pass through unchanged, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import mixing, pii, piece_sampling, quality, shingle_join
from postlake.llm.common import load
from postlake.session import fresh_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns that stages read or change.
COLUMNS = ("doc_id", "text", "source", "n_chars")


def passing_others(stage: Stage) -> Stage:
    """``stage`` with all other columns renamed on its way, so that none clashes with its own."""

    @wraps(stage)
    def passed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        renamed = docs.toDF(*(c if c in COLUMNS else f"other_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, renamed, sf_dir).toDF(*docs.columns)

    return passed


@passing_others
def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, finds fit for training.

    Null and blank texts never are.  Copies are judged alike.
    """
    rated = quality.rate_documents(docs, load(spark, sf_dir, "labels"))
    return rated.where("selected").select(*docs.columns)


@passing_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles.

    Null and blank texts belong to no group and stay.
    """
    return shingle_join.keep_one_of_each(docs)


@passing_others
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths counted anew; null texts stay null."""
    redacted = pii.redact_documents(docs, pii.fit_judge(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@passing_others
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources follow their square-root weights, shuffled.

    Documents without a source form one of their own; equal rows are repeated equally often.
    """
    return mixing.mix_sources(docs, mixing.source_weights(docs)).select(*docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``piece_ids``, a sampled segmentation into pieces, null for a null text.

    A column of that name is replaced.
    """
    return piece_sampling.sample_pieces(docs, piece_sampling.piece_model())


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("sample_pieces", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``, storing what each returns."""
    docs, root = load(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
