"""Scraper-side record shaping: the feeds as the scraper's raw documents.

``nest_comments`` turns flat comment observations into each post's ordered
comment map (re-scraped comments keep their first position and last values);
``post_records`` and ``profile_snapshot`` shape the feeds into the raw post
and profile documents of one scrape run, which the export jobs write as
named JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.ids import surrogate_id
from postlake.functions.media import classify_media
from postlake.functions.text import caption_hashtags, caption_mentions
from postlake.functions.time import SECOND_PATTERN, local_to_epoch, run_day, run_time_text
from postlake.operators.latest import first_and_last
from postlake.plans.context import start
from postlake.plans.ingest import run_time
from postlake.plans.profiles import profile_snapshot
from postlake.schemas import COMMENT_MAP
from postlake.sinks.documents import write_json_documents


def nest_comments(comments: DataFrame) -> DataFrame:
    """Per post, the map comment id -> {author, date, text, likes}.

    A re-scraped id keeps its first position and its last values; entries are
    ordered by first position.  This builds one row per post by design (the
    scraper's document shape), so a viral post is one large row.
    """
    cur = first_and_last(
        comments, ["post_key", "id"], "seq", ["owner", "created_at_utc", "text", "likes_count"]
    )
    entry = F.struct(
        F.col("first_seq"),
        F.col("id"),
        F.struct(
            F.col("owner").alias("author"),
            F.date_format("created_at_utc", SECOND_PATTERN).alias("date"),
            F.col("text"),
            F.col("likes_count").alias("likes"),
        ).alias("value"),
    )
    grouped = cur.groupBy("post_key").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    return grouped.select(
        "post_key",
        F.map_from_entries(
            F.transform("e", lambda x: F.struct(x["id"].cast("string"), x["value"]))
        ).alias("comments"),
        F.size("e").cast("long").alias("n_comments"),
    )


def nest_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's comment observations nested into one ordered map."""
    run = start(spark, folder)
    return nest_comments(run.table("feed_comments"))


def attach_comments(posts: DataFrame, comments: DataFrame, name: str = "comment_map") -> DataFrame:
    """Each post with its nested comment map (``{}`` when it has none)."""
    nested = nest_comments(comments).select("post_key", F.col("comments").alias(name))
    return posts.join(nested, "post_key", "left").withColumn(
        name, F.coalesce(F.col(name), F.create_map().cast(COMMENT_MAP))
    )


def stamp_ingestion(df: DataFrame, run_ts: str) -> DataFrame:
    """Adds the run's ``ingestion_date`` (six fraction digits) to every row."""
    return df.withColumn("ingestion_date", F.lit(run_time_text(run_ts)))


def post_records(posts: DataFrame, comments: DataFrame, run_ts: str, zone: str = "UTC") -> DataFrame:
    """The scraper's raw post records from the flat feeds, one per post."""
    uuid = surrogate_id("post_key")
    joined = attach_comments(posts.withColumnRenamed("comments", "_reported"), comments, "_nested")
    return stamp_ingestion(joined, run_ts).select(
        "post_key",
        uuid.alias("uuid"),
        local_to_epoch("date", zone).alias("date"),
        classify_media(F.col("url"), F.col("video_url")).alias("media"),
        F.col("url").alias("picture"),
        F.col("video_url").alias("video"),
        F.col("video_view_count").alias("video_viewers_count"),
        "caption",
        "likes",
        caption_hashtags("caption").alias("hashtags"),
        caption_mentions("caption").alias("mentions"),
        F.col("_reported").alias("post_comments"),
        F.col("_nested").alias("comments"),
        "ingestion_date",
        F.concat(
            uuid, F.lit("_"), F.date_format("date", "yyyyMMdd"), F.lit(f"_{run_day(run_ts)}.json")
        ).alias("file_name"),
    )


def export_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Shape the feeds into raw post documents and write each as
    ``{"data": payload}`` in its own file; returns the records."""
    run = start(spark, folder)
    records = post_records(run.table("feed_posts"), run.table("feed_comments"), run_time(spark))
    path = f"{run.root}/raw_records"
    records.write.mode("errorifexists").parquet(path)
    records = spark.read.parquet(path)
    payload = [c for c in records.columns if c not in ("post_key", "file_name")]
    write_json_documents(
        records.select(*payload, "file_name"), run.shared("raw_posts"), name_col="file_name",
        wrap_key="data",
    )
    return records


def export_profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One dated snapshot document per account for the current run, written
    as ``<username>_<run day>.json`` with null fields kept."""
    run = start(spark, folder)
    snaps = profile_snapshot(run.table("profiles"), run_time(spark))
    path = f"{run.root}/snapshot_rows"
    snaps.write.mode("errorifexists").parquet(path)
    snaps = spark.read.parquet(path)
    write_json_documents(snaps, run.shared("profile_snapshots"), name_col="file_name")
    return snaps
