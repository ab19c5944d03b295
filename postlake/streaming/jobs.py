"""Streaming jobs over arriving feed, snapshot and change rows.

Every job is a function of a streaming DataFrame plus a result path and a
checkpoint path, returning the started ``StreamingQuery``; state lives in the
checkpoint, so a job can be stopped and restarted any number of times and
resumes where it stopped.  ``run_*`` helpers for the input folders start the
job with ``availableNow`` (consume what has arrived, then stop) and return the
current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from postlake.functions.text import caption_hashtags
from postlake.functions.time import snapshot_time
from postlake.plans.bronze import change_order, comments_array_to_map, RESULT_FIELDS
from postlake.plans.context import start
from postlake.schemas import BRONZE, PROFILE_SNAPSHOTS, TABLE_SCHEMAS
from postlake.session import is_directory
from postlake.streaming.sinks import appended_rows, batch_log_writer, latest_by_key, merging_writer


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    When ``<folder>/<name>.parquet`` is a folder of part files, that folder is
    streamed; otherwise files named ``<name>*.parquet`` directly in ``folder``
    are picked up.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table_folder = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, table_folder):
        return reader.parquet(table_folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _start(df: DataFrame, keys: list[str] | None, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the latest row for ``keys`` at ``path``, or without keys append all rows there."""
    return (
        df.writeStream.outputMode("update" if keys else "append")
        .foreachBatch(merging_writer(path, keys) if keys else batch_log_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


AVAILABLE_NOW = {"availableNow": True}

# ---------------------------------------------------------------------------
# Current profiles from arriving snapshots.
# ---------------------------------------------------------------------------

PROFILE_VALUES = ["full_name", "biography", "followers", "following", "posts", "ingestion_date"]


def profile_upsert(snapshots: DataFrame, path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Keep the latest snapshot per username; older or equal ones change nothing."""
    order = F.struct(snapshot_time("ingestion_date").alias("t"), F.col("ingestion_date"))
    latest = snapshots.groupBy("username").agg(
        F.max_by(F.struct(*PROFILE_VALUES), order).alias("v")
    ).select("username", *[F.col("v")[c].alias(c) for c in PROFILE_VALUES])
    return _start(latest, ["username"], path, checkpoint, trigger)


def current_profiles(spark: SparkSession, path: str) -> DataFrame:
    return latest_by_key(spark, path, ["username"], PROFILE_SNAPSHOTS)


def stream_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the profile snapshots into the current profile table."""
    run = start(spark, folder, "streams")
    q = profile_upsert(read_stream(spark, folder, "profile_snapshots"),
                       f"{run.root}/profiles", f"{run.root}/_checkpoint")
    q.awaitTermination()
    return current_profiles(spark, f"{run.root}/profiles")


# ---------------------------------------------------------------------------
# Document store change feed to current posts.
# ---------------------------------------------------------------------------

_BRONZE_STATE = StructType([
    StructField("id", StringType()),
    StructField("results", BRONZE["results"].dataType),
    StructField("op", StringType()),
    StructField("version_ts", LongType()),
])


def bronze_upsert(changes: DataFrame, path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Merge change rows by envelope id: a later ``_ts`` (or an equal one with a
    stronger operation) wins; late older versions and replays change nothing."""
    order = change_order(F.col("_ts"), F.col("__usr_opType"))
    merged = changes.groupBy("id").agg(
        F.max_by(F.struct("results", F.col("__usr_opType").alias("op")), order).alias("v"),
        F.max(order).alias("o"),
    ).select("id", F.col("v.results").alias("results"), F.col("v.op").alias("op"),
             F.col("o.ts").alias("version_ts"))
    return _start(merged, ["id"], path, checkpoint, trigger)


def current_posts(spark: SparkSession, path: str) -> DataFrame:
    """The merged target: current documents, deletes removed, results flattened."""
    cur = latest_by_key(spark, path, ["id"], _BRONZE_STATE).where(F.col("op") != "delete")
    r = F.col("results")
    return cur.select(
        "id",
        r["id"].alias("result_id"),
        *[r[c].alias(c) for c in RESULT_FIELDS],
        comments_array_to_map(r["comments"]).alias("comments"),
        r["ingestion_date"].alias("ingestion_date"),
        "version_ts",
    )


def stream_bronze_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the bronze change feed to a current-posts table."""
    run = start(spark, folder, "streams")
    q = bronze_upsert(read_stream(spark, folder, "bronze_posts"),
                      f"{run.root}/posts", f"{run.root}/_checkpoint")
    q.awaitTermination()
    return current_posts(spark, f"{run.root}/posts")


# ---------------------------------------------------------------------------
# Live comment counts and exactly-once comment forwarding.
# ---------------------------------------------------------------------------

_COUNT_STATE = StructType([StructField("post_key", StringType()), StructField("comments", LongType())])
_LAST_STATE = StructType([
    StructField("post_key", StringType()), StructField("last_comment_at", TimestampNTZType())
])


def comment_counts(comments: DataFrame, path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> list[StreamingQuery]:
    """Two stateful queries over the comment stream: distinct comment ids per
    post (deduplication state, then a count) and the latest comment time."""
    counts = (
        comments.dropDuplicates(["post_key", "id"])
        .groupBy("post_key")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    last = comments.groupBy("post_key").agg(F.max("created_at_utc").alias("last_comment_at"))
    return [
        _start(counts, ["post_key"], f"{path}/counts", f"{checkpoint}/counts", trigger),
        _start(last, ["post_key"], f"{path}/last", f"{checkpoint}/last", trigger),
    ]


def current_comment_counts(spark: SparkSession, path: str) -> DataFrame:
    counts = latest_by_key(spark, f"{path}/counts", ["post_key"], _COUNT_STATE)
    last = latest_by_key(spark, f"{path}/last", ["post_key"], _LAST_STATE)
    return counts.join(last, "post_key", "full_outer").select(
        "post_key", F.coalesce("comments", F.lit(0)).alias("comments"), "last_comment_at"
    )


def stream_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-post comment counts and last comment time."""
    run = start(spark, folder, "streams")
    for q in comment_counts(read_stream(spark, folder, "feed_comments"),
                            f"{run.root}/comment_counts", f"{run.root}/_checkpoint"):
        q.awaitTermination()
    return current_comment_counts(spark, f"{run.root}/comment_counts")


_DEDUP_OUT = StructType([
    StructField("post_key", StringType()), StructField("id", LongType()),
    StructField("created_at_utc", TimestampNTZType()),
])


def comment_dedup(comments: DataFrame, path: str, checkpoint: str, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Forward each (post_key, id) once to an append-only sink; re-scrapes and
    repeated rows are dropped by the deduplication state."""
    first = comments.dropDuplicates(["post_key", "id"]).select("post_key", "id", "created_at_utc")
    return _start(first, None, path, checkpoint, trigger)


def stream_comment_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment of the stream forwarded exactly once."""
    run = start(spark, folder, "streams")
    q = comment_dedup(read_stream(spark, folder, "feed_comments"),
                      f"{run.root}/comments", f"{run.root}/_checkpoint")
    q.awaitTermination()
    return appended_rows(spark, f"{run.root}/comments", _DEDUP_OUT)


# ---------------------------------------------------------------------------
# Hashtag windows over the post stream.
# ---------------------------------------------------------------------------

_WINDOW_STATE = StructType([
    StructField("window_start", TimestampNTZType()), StructField("hashtag", StringType()),
    StructField("posts", LongType()),
])


def _post_tags(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("date").isNotNull()).select(
        "post_key", "date", F.explode(F.array_distinct(caption_hashtags("caption"))).alias("hashtag")
    )


def hashtag_windows(posts: DataFrame, path: str, checkpoint: str, length: str = "1 hour",
                    slide: str | None = None, trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Distinct posts per hashtag and event-time window of the post's date.

    No watermark: a post arriving late still updates its window.
    """
    w = F.window("date", length, slide) if slide else F.window("date", length)
    counts = _post_tags(posts).groupBy(w.alias("w"), "hashtag").agg(
        F.count(F.lit(1)).alias("posts")
    ).select(F.col("w.start").alias("window_start"), "hashtag", "posts")
    return _start(counts, ["window_start", "hashtag"], path, checkpoint, trigger)


def current_windows(spark: SparkSession, path: str) -> DataFrame:
    return latest_by_key(spark, path, ["window_start", "hashtag"], _WINDOW_STATE)


def stream_hashtag_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag use per hour of posting from the post stream."""
    run = start(spark, folder, "streams")
    q = hashtag_windows(read_stream(spark, folder, "feed_posts"),
                        f"{run.root}/hourly", f"{run.root}/_checkpoint")
    q.awaitTermination()
    return current_windows(spark, f"{run.root}/hourly")


def trending_hashtags(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """Top ``k`` hashtags of each window (ties kept) from the window counts."""
    from postlake.operators.ranking import top_with_ties

    return top_with_ties(current_windows(spark, path), ["window_start"], "posts", k)


def stream_trending_hashtags_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Top hashtags of each sliding 24-hour window, advancing hourly."""
    run = start(spark, folder, "streams")
    q = hashtag_windows(read_stream(spark, folder, "feed_posts"), f"{run.root}/sliding",
                        f"{run.root}/_checkpoint", length="24 hours", slide="1 hour")
    q.awaitTermination()
    return trending_hashtags(spark, f"{run.root}/sliding")


# ---------------------------------------------------------------------------
# Event-time counts with a watermark, diverting late comments.
# ---------------------------------------------------------------------------

_LATE_ROWS = StructType([
    StructField("post_key", StringType()), StructField("id", LongType()),
    StructField("created_at_utc", TimestampNTZType()), StructField("watermark", TimestampNTZType()),
])
_HOURLY = StructType([
    StructField("post_key", StringType()), StructField("hour", TimestampNTZType()),
    StructField("comments", LongType()),
])


def late_comment_router(path: str, delay_seconds: int):
    """``foreachBatch`` function: per micro-batch, comments older than the
    watermark (latest event time of earlier batches minus the delay) go to the
    late table; the rest are counted per post and hour.  Each batch writes its
    own partitions, and the watermark it used is recorded with them, so a
    replayed batch reproduces the same split."""
    from pyspark.sql.utils import AnalysisException

    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            marks = spark.read.parquet(f"{path}/marks").where(F.col("_batch") < batch_id)
            prev = marks.agg(F.max("max_event")).collect()[0][0]
        except AnalysisException:
            prev = None
        rows = batch.select("post_key", "id", "created_at_utc")
        if prev is None:
            wm = F.lit(None).cast("timestamp_ntz")
        else:
            wm = F.timestamp_add("SECOND", F.lit(-delay_seconds), F.lit(prev))
        tagged = rows.withColumn("watermark", wm)
        is_late = F.col("watermark").isNotNull() & (F.col("created_at_utc") < F.col("watermark"))
        writer = batch_log_writer
        writer(f"{path}/late")(tagged.where(is_late), batch_id)
        hourly = (
            tagged.where(~is_late | F.col("watermark").isNull())
            .groupBy("post_key", F.date_trunc("hour", "created_at_utc").alias("hour"))
            .agg(F.count(F.lit(1)).alias("comments"))
        )
        writer(f"{path}/hourly")(hourly, batch_id)
        writer(f"{path}/marks")(rows.agg(F.max("created_at_utc").alias("max_event")), batch_id)

    return route


def late_comments(comments: DataFrame, path: str, checkpoint: str, delay_seconds: int = 6 * 3600,
                  trigger=AVAILABLE_NOW) -> StreamingQuery:
    """Count comments per post and hour; divert those behind the watermark.

    A comment counts when it is first seen; later observations of it change nothing.
    """
    first = comments.dropDuplicates(["post_key", "id"])
    return (
        first.writeStream.foreachBatch(late_comment_router(path, delay_seconds))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def hourly_with_late(spark: SparkSession, path: str) -> DataFrame:
    """Per post and hour: comments counted on time and comments diverted late."""
    on_time = appended_rows(spark, f"{path}/hourly", _HOURLY).groupBy("post_key", "hour").agg(
        F.sum("comments").alias("comments"))
    late = appended_rows(spark, f"{path}/late", _LATE_ROWS).groupBy(
        "post_key", F.date_trunc("hour", "created_at_utc").alias("hour")
    ).agg(F.count(F.lit(1)).alias("late_comments"))
    return on_time.join(late, ["post_key", "hour"], "full_outer").select(
        "post_key", "hour",
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("late_comments", F.lit(0)).cast("long").alias("late_comments"),
    )


# Reference SQL (DuckDB dialect) for the final result after the whole input
# has streamed, used to check the jobs.
COMMENT_COUNTS_SQL = """
SELECT post_key, count(DISTINCT id) AS comments, max(created_at_utc) AS last_comment_at
FROM feed_comments GROUP BY post_key
"""

COMMENT_DEDUP_SQL = """
SELECT post_key, id, min(created_at_utc) AS created_at_utc FROM feed_comments GROUP BY post_key, id
"""

_POST_TAGS_CTE = r"""
tags AS (SELECT DISTINCT post_key, date, h AS hashtag
         FROM (SELECT post_key, date,
                      unnest(regexp_extract_all(lower(caption), '#([\p{L}\p{N}_]+)', 1)) AS h
               FROM feed_posts WHERE caption IS NOT NULL AND date IS NOT NULL))
"""

HASHTAG_WINDOWS_SQL = f"""
WITH {_POST_TAGS_CTE}
SELECT date_trunc('hour', date) AS window_start, hashtag, count(DISTINCT post_key) AS posts
FROM tags GROUP BY 1, 2
"""

TRENDING_HASHTAGS_SLIDING_SQL = f"""
WITH {_POST_TAGS_CTE},
w AS (SELECT date_trunc('hour', date) - to_hours(k) AS window_start, hashtag, post_key
      FROM tags, range(24) t(k)),
c AS (SELECT window_start, hashtag, count(DISTINCT post_key) AS posts FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY window_start ORDER BY posts DESC) AS INTEGER) AS rank FROM c)
SELECT window_start, hashtag, posts, rank FROM r WHERE rank <= 5
"""
