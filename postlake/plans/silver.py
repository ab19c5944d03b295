"""Bronze to silver: flatten post documents into four tables.

All four are narrow transforms of bronze (projection and ``explode``) with no
shuffle: scan, generate and project fuse into one code-generated stage, and
nested-column pruning reads only the ``results`` fields each table uses.
Silver keeps every bronze row as it is: repeated rows, every version of a
document and delete rows all pass through, as the reports downstream expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.time import epoch_to_text, parse_comment_time
from postlake.plans.context import start
from postlake.sinks.layers import overwrite_layer, replace_layer

POST_FIELDS = [
    "media",
    "media_url",
    "video_viewers_count",
    "caption",
    "likes",
    "post_comments",
    "ingestion_date",
]


def silver_posts(bronze: DataFrame) -> DataFrame:
    """One row per bronze row; ``created_date`` is the epoch as UTC text.

    The post id is ``results.id``, not the envelope id.  Null ``results`` gives
    an all-null row.
    """
    return bronze.select(
        F.col("results.id").alias("id"),
        epoch_to_text(F.col("results.date")).alias("created_date"),
        *[F.col(f"results.{c}").alias(c) for c in POST_FIELDS],
    )


def silver_comments(bronze: DataFrame) -> DataFrame:
    """One row per element of ``results.comments`` with a parsed UTC time.

    A null or empty array gives no row; a malformed date gives a null time.
    """
    exploded = bronze.select(
        F.col("results.id").alias("post_id"), F.col("results.comments").alias("_list")
    ).select("post_id", F.explode("_list").alias("c"))
    return exploded.select(
        "post_id",
        F.col("c.comment_id").alias("comment_id"),
        F.col("c.author").alias("author"),
        F.col("c.text").alias("text"),
        F.col("c.likes").alias("likes"),
        parse_comment_time(F.col("c.date")).alias("created_date"),
    )


def _explode_list(bronze: DataFrame, field: str) -> DataFrame:
    # Project the two nested fields first, so the scan reads only them whatever
    # runs downstream of the explode.
    return bronze.select(
        F.col("results.id").alias("post_id"), F.col(f"results.{field}").alias("_list")
    ).select("post_id", F.explode("_list").alias(field))


def silver_hashtags(bronze: DataFrame) -> DataFrame:
    """One row per hashtag element: repeats, case and null elements kept."""
    return _explode_list(bronze, "hashtags")


def silver_mentions(bronze: DataFrame) -> DataFrame:
    """One row per mention element: repeats, case and null elements kept."""
    return _explode_list(bronze, "mentions")


SILVER_TABLES = {
    "posts": silver_posts,
    "comments": silver_comments,
    "hashtags": silver_hashtags,
    "mentions": silver_mentions,
}


def write_silver(bronze: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Build silver table ``name`` from bronze and store it under ``root``.

    Posts refuse a schema change; the other three replace rows and schema.
    """
    df = SILVER_TABLES[name](bronze)
    if name == "posts":
        return overwrite_layer(df, root, "silver", name, fmt)
    return replace_layer(df, root, "silver", name, fmt)


def _build(spark: SparkSession, folder: str, name: str) -> DataFrame:
    run = start(spark, folder)
    path = write_silver(run.table("bronze_posts"), run.root, name)
    return spark.read.parquet(path)


def build_silver_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten bronze posts into silver/posts and return the stored table."""
    return _build(spark, folder, "posts")


def build_silver_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Explode bronze comments into silver/comments and return the stored table."""
    return _build(spark, folder, "comments")


def build_silver_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Explode bronze hashtag lists into silver/hashtags."""
    return _build(spark, folder, "hashtags")


def build_silver_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Explode bronze mention lists into silver/mentions."""
    return _build(spark, folder, "mentions")


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
SILVER_POSTS_SQL = """
SELECT results.id AS id,
       strftime(make_timestamp(results.date * 1000000), '%Y-%m-%d %H:%M:%S') AS created_date,
       results.media AS media, results.media_url AS media_url,
       results.video_viewers_count AS video_viewers_count, results.caption AS caption,
       results.likes AS likes, results.post_comments AS post_comments,
       results.ingestion_date AS ingestion_date
FROM bronze_posts
"""

SILVER_COMMENTS_SQL = """
SELECT post_id, c.comment_id AS comment_id, c.author AS author, c.text AS text,
       c.likes AS likes,
       CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(c.date, '%Y-%m-%d %H:%M:%S') END AS created_date
FROM (SELECT results.id AS post_id, unnest(results.comments) AS c FROM bronze_posts)
"""

SILVER_HASHTAGS_SQL = """
SELECT results.id AS post_id, unnest(results.hashtags) AS hashtags FROM bronze_posts
"""

SILVER_MENTIONS_SQL = """
SELECT results.id AS post_id, unnest(results.mentions) AS mentions FROM bronze_posts
"""
