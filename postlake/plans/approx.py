"""Approximate and sampled analytics for dashboards over very large volumes.

* Distinct counts use HyperLogLog: sketches of bounded size, merged map-side, so
  no distinct value is shuffled.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
* The top hashtags use an exact partial/final count and a top-k take: the
  tag vocabulary, not the occurrences, is what crosses the shuffle.
* The post sample is a hash of the post key, so it is reproducible for a seed
  and independent of partitioning.
* Near-duplicate captions use MinHash with LSH banding; candidates are
  verified with the exact Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from postlake.functions.media import feed_media
from postlake.functions.text import normalize_caption
from postlake.plans.captions import hashtag_occurrences
from postlake.plans.context import inputs
from postlake.session import checkpoint_root

# Relative standard deviation of the HyperLogLog++ sketches (2^12 registers).
HLL_RSD = 0.02
# Each post's sketch of its commenters has 2^12 registers: a standard error below 2 %.
SKETCH_BITS = 12
# Accuracy of the quantile summaries: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_commenters(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimated distinct commenters per post owner.

    Each post's commenters become one sketch, and only the sketches are joined to
    the posts' owners and merged, however many comments there are.
    """
    owners = posts.where(F.col("owner").isNotNull()).select("post_key", F.col("owner").alias("account"))
    sketches = (
        comments.where(F.col("owner").isNotNull())
        .groupBy("post_key")
        .agg(F.hll_sketch_agg("owner", SKETCH_BITS).alias("people"))
    )
    return (
        sketches.join(owners, "post_key")
        .groupBy("account")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("estimate"))
    )


def approx_distinct_commenters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's estimated number of distinct commenters."""
    run = inputs(spark, folder)
    return approx_distinct_commenters(run.table("feed_posts"), run.table("feed_comments"))


def approx_like_quantiles(posts: DataFrame) -> DataFrame:
    """Per owner: exact count and approximate median and 90th percentile likes."""
    eligible = posts.where(F.col("owner").isNotNull() & F.col("likes").isNotNull())
    out = eligible.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("likes", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select("owner", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_like_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's approximate median and 90th-percentile likes."""
    return approx_like_quantiles(inputs(spark, folder).table("feed_posts"))


def approx_top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags with their counts and rank.

    Counting is partial/final, and the top ``k`` is taken per partition and
    merged (``TakeOrderedAndProject``), so there is no global sort.
    """
    counts = (
        hashtag_occurrences(posts)
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("estimate"))
    )
    top = counts.orderBy(F.col("estimate").desc(), F.col("hashtag")).limit(k)
    return top.select(
        "hashtag",
        "estimate",
        F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col("hashtag")))
        .cast("int").alias("rank"),
    )


def approx_top_hashtags_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most used hashtags and their counts."""
    return approx_top_hashtags(inputs(spark, folder).table("feed_posts"))


def approx_daily_distinct_hashtags(posts: DataFrame) -> DataFrame:
    """Estimated distinct hashtags per posting day (HyperLogLog++)."""
    occ = hashtag_occurrences(posts.where(F.col("date").isNotNull()), "date")
    return occ.groupBy(F.to_date("date").alias("day")).agg(
        F.approx_count_distinct("hashtag", HLL_RSD).alias("estimate")
    )


def approx_daily_distinct_hashtags_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many different hashtags are used each day (estimate)."""
    return approx_daily_distinct_hashtags(inputs(spark, folder).table("feed_posts"))


def stratified_post_sample(posts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of posts within each media type.

    Each post is kept independently with probability ``fraction``, decided by a
    64-bit hash of (seed, post_key) mapped to [0, 1): the same seed and input
    give the same rows on any cluster layout.
    """
    h = F.xxhash64(F.lit(seed), F.col("post_key"))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return (
        posts.select("post_key", feed_media("url", "video_url").alias("media"), u.alias("_u"))
        .where(F.col("_u") < fraction)
        .drop("_u")
    )


def stratified_post_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of posts per media type."""
    return stratified_post_sample(inputs(spark, folder).table("feed_posts"))


def with_shingles(df: DataFrame, normalized: str, out: str, n: int = 3) -> DataFrame:
    """Keeps rows whose normalized caption has at least ``n`` words and adds
    ``out``: their distinct word ``n``-grams.

    Rows are filtered on the word count before the n-grams are built, so no
    filter ever refers to the n-gram column: a filter pushed below the
    projection would copy the whole expression, and inside the n-gram lambda
    the caption would be split again for every position.
    """
    words = df.withColumn("_words", F.split(F.col(normalized), " ")).where(
        F.size("_words") >= n
    )
    grams = F.transform(
        F.sequence(F.lit(0), F.size("_words") - n),
        lambda i: F.array_join(F.slice(F.col("_words"), i + 1, n), " "),
    )
    return words.withColumn(out, F.array_distinct(grams)).drop("_words")


_MERSENNE = np.uint64((1 << 61) - 1)


def minhash_signature(num_hashes: int, seed: int):
    """A vectorized UDF: array of 64-bit shingle hashes -> ``num_hashes`` minima
    of the universal hashes ``(a * h + b) mod (2^61 - 1)``, with ``a, b`` drawn
    from ``seed``.  Hash inputs are the low 32 bits, so products fit in 64 bits.
    """
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 1 << 32, size=num_hashes, dtype=np.uint64)
    b = rng.integers(0, 1 << 32, size=num_hashes, dtype=np.uint64)

    @pandas_udf(ArrayType(LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            x = np.asarray(h, dtype=np.int64).astype(np.uint64) & np.uint64(0xFFFFFFFF)
            v = (np.outer(x, a) + b) % _MERSENNE
            out.append(v.min(axis=0).astype(np.int64))
        return pd.Series(out)

    return signature


def near_duplicate_pairs(
    posts: DataFrame,
    threshold: float = 0.7,
    bands: int = 20,
    rows_per_band: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Pairs of posts whose caption 3-gram sets have Jaccard >= ``threshold``.

    MinHash signatures are computed inside each row (one hash family member
    per signature slot over the row's own shingle array), so shingles never
    shuffle.  Identical shingle sets are collapsed first, so a template shared
    by many posts is one candidate.  Candidates share all ``rows_per_band``
    slots of some band; a pair at similarity 0.8 shares a band with probability
    1 - (1 - 0.8^5)^20 > 0.999.  Every candidate is verified with the exact
    Jaccard similarity, which is also the reported similarity.
    """
    k = bands * rows_per_band
    normalized = posts.select("post_key", normalize_caption("caption").alias("norm"))
    sets = with_shingles(normalized, "norm", "s").select("post_key", F.array_sort("s").alias("s"))
    sets = sets.withColumn("set_id", F.sha2(F.array_join("s", "\u0001"), 256))
    checkpoint_root(posts.sparkSession)
    sets = sets.checkpoint()

    distinct_sets = sets.groupBy("set_id").agg(F.first("s").alias("s"))
    signature = minhash_signature(k, seed)
    signed = distinct_sets.select(
        "set_id", signature(F.transform("s", lambda x: F.xxhash64(x))).alias("sig")
    )
    sig = F.col("sig")
    banded = signed.select(
        "set_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice(sig, b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    a = banded.alias("a")
    b = banded.alias("b")
    candidates = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.set_id") < F.col("b.set_id"))
        .select(F.col("a.set_id").alias("x"), F.col("b.set_id").alias("y"))
        .distinct()
    )
    sx = distinct_sets.select(F.col("set_id").alias("x"), F.col("s").alias("sx"))
    sy = distinct_sets.select(F.col("set_id").alias("y"), F.col("s").alias("sy"))
    jac = F.size(F.array_intersect("sx", "sy")) / F.size(F.array_union("sx", "sy"))
    similar = (
        candidates.join(sx, "x").join(sy, "y")
        .select("x", "y", jac.cast("double").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    members = sets.select("set_id", "post_key")
    ma = members.select(F.col("set_id").alias("x"), F.col("post_key").alias("pa"))
    mb = members.select(F.col("set_id").alias("y"), F.col("post_key").alias("pb"))
    across = similar.join(ma, "x").join(mb, "y").select("pa", "pb", "similarity")
    within = (
        ma.alias("m1").join(mb.alias("m2"), F.col("m1.x") == F.col("m2.y"))
        .where(F.col("pa") < F.col("pb"))
        .select("pa", "pb", F.lit(1.0).alias("similarity"))
    )
    # A post has one set, and two sets are compared once, so no pair comes twice.
    return across.unionByName(within).select(
        F.least("pa", "pb").alias("post_a"), F.greatest("pa", "pb").alias("post_b"), "similarity"
    )


def approx_caption_near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of posts with nearly identical captions."""
    return near_duplicate_pairs(inputs(spark, folder).table("feed_posts"))


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
NEAR_DUPLICATES_EXACT_SQL = r"""
WITH n AS (SELECT post_key,
                  string_split(nullif(trim(regexp_replace(lower(nfc_normalize(caption)), '\s+', ' ', 'g')), ''), ' ') AS w
           FROM feed_posts WHERE caption IS NOT NULL),
g AS (SELECT post_key, list_distinct([array_to_string(w[i:i+2], ' ') FOR i IN range(1, len(w) - 1)]) AS s
      FROM n WHERE len(w) >= 3),
p AS (SELECT a.post_key AS post_a, b.post_key AS post_b,
             len(list_intersect(a.s, b.s))::DOUBLE / len(list_distinct(list_concat(a.s, b.s))) AS j
      FROM g a JOIN g b ON a.post_key < b.post_key)
SELECT post_a, post_b, j AS similarity FROM p WHERE j >= 0.7
"""
