"""Mixing document sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's
target repetition rate, so a source reaches its weight in expectation without
any source being collected, sorted or cut.  The randomness comes from a hash of
the document, so a rerun gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.common import load, stored, without

#: Rates are broadcast up to so many numbers (8 bytes each) and joined by a shuffle beyond.
BROADCAST_NUMBERS = 2_000_000
#: A higher rate is the sum of several draws, as the steps of one distribution get many.
MOST_RATE = 500


def _size(text: Column) -> Column:
    """UTF-8 bytes of a text; one for a null or empty text, so that it counts."""
    return F.greatest(F.coalesce(F.octet_length(text), F.lit(0)), F.lit(1)).cast("double")


def source_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``source, weight``: each source's bytes to the power ``exponent``.

    1 keeps the sources' natural shares and 0 makes them equal; values between
    lift small sources.  Null is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(_size(F.col("text"))).alias("bytes"))
    return sizes.select("source", F.pow("bytes", F.lit(exponent)).alias("weight"))


def _poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... for one rate.

    Summed from logarithms, so that large rates don't underflow, and continued
    until what is left is below the resolution of a double.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    first = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("upto"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(
            log_p.alias("log_p"),
            F.concat(state["upto"], F.array(F.element_at(state["upto"], -1) + F.exp(log_p))).alias("upto"),
        )

    return F.aggregate(F.sequence(F.lit(1), last), first, add, lambda state: state["upto"])


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Documents repeated so that each source's bytes follow ``weights``.

    ``weights`` has ``source, weight`` with one row for a source; weights need
    not sum to 1.  The mixture has about ``epochs`` times the input's bytes.
    A source without a weight, or with a null, zero or negative one, is left
    out.  Returns the columns of ``docs`` and ``copy`` (from 1), which replaces
    an input column of that name, in an order shuffled over the whole output.

    Rows that agree in ``doc_id`` and ``text`` are repeated equally often; null
    ids and texts are values like any other.  An empty table gives an empty one.
    """
    key = F.struct(F.col("source"))
    sizes = docs.groupBy("source").agg(F.sum(_size(F.col("text"))).alias("bytes"))
    wanted = weights.where(F.col("weight") > 0).select(key.alias("key"), "weight")
    # A row for each source; its totals are two numbers.
    shares = stored(sizes.select(key.alias("key"), "bytes").join(wanted, "key"))
    all_bytes, all_weight = shares.agg(F.sum("bytes"), F.sum("weight")).first()
    scale = epochs * (all_bytes or 0.0) / (all_weight or 1.0)
    rate = F.col("weight") / F.col("bytes") * scale
    draws = F.greatest(F.ceil(rate / MOST_RATE), F.lit(1))
    rates = stored(shares.select(F.col("key").alias("rate_key"), draws.alias("draws"), _poisson_steps(rate / draws).alias("upto")))
    # Spark can't tell the size of stored rows, so it would shuffle all texts for this join.
    if (rates.agg(F.sum(F.size("upto") + 10)).first()[0] or 0) <= BROADCAST_NUMBERS:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct(*without(docs, ["copy"])).alias("doc"), key.alias("key"))
    drawn = F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("doc.text"))

    def times(number: Column) -> Column:
        uniform = (F.shiftrightunsigned(number, 11).cast("double") + 0.5) / F.lit(float(2**53))
        return F.size(F.filter("upto", lambda p: p <= uniform))

    # Poisson numbers add up to a Poisson number of the summed rate.
    more = F.aggregate(
        F.sequence(F.lit(2).cast("long"), F.col("draws")), times(drawn), lambda n, i: n + times(F.xxhash64(drawn, i))
    )
    copies = (
        rows.join(rates, F.col("key") == F.col("rate_key"))
        .select("doc", drawn.alias("drawn"), F.when(F.col("draws") > 1, more).otherwise(times(drawn)).alias("times"))
        .where("times > 0")
        .select("doc", "drawn", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .withColumn("place", F.xxhash64("drawn", "copy", F.lit(seed)))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to square-root weights of their sources, one epoch in size."""
    docs = load(spark, folder, "documents")
    return mix_sources(docs, source_weights(docs))
