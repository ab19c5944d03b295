"""Profile snapshots: the current profile table, follower growth and a
type-2 history of names and biographies.

Snapshot time is the scrape run's text parsed strictly (see
``functions.time.snapshot_time``), so late rows count by their time, not their
position.  Windows here are per account and ordered by run, so each window
partition holds one row per scrape run of one account: small and bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.time import snapshot_time
from postlake.operators.latest import latest_per_key
from postlake.plans.context import inputs

SNAPSHOT_COLUMNS = ["full_name", "biography", "followers", "following", "posts", "ingestion_date"]


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """The most recent snapshot of each account, all columns copied."""
    timed = snapshots.withColumn("_t", snapshot_time("ingestion_date"))
    return latest_per_key(
        timed, ["username"], F.struct(F.col("_t"), F.col("ingestion_date")), SNAPSHOT_COLUMNS
    )


def latest_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile table: each account's latest scraped snapshot."""
    return latest_profiles(inputs(spark, folder).table("profile_snapshots"))


def _distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.dropDuplicates(["username", "ingestion_date"]).withColumn(
        "_t", snapshot_time("ingestion_date")
    )


def follower_growth(snapshots: DataFrame) -> DataFrame:
    """Follower change between consecutive snapshots of each account."""
    snaps = _distinct_snapshots(snapshots)
    by_user = Window.partitionBy("username").orderBy("_t", "ingestion_date")
    prev = F.lag("followers").over(by_user)
    return snaps.select(
        "username", "ingestion_date", "followers",
        prev.alias("prev_followers"),
        (F.col("followers") - prev).alias("delta"),
    )


def follower_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's follower change between consecutive snapshots."""
    return follower_growth(inputs(spark, folder).table("profile_snapshots"))


def follower_change_vs_posting(snapshots: DataFrame, posts: DataFrame) -> DataFrame:
    """Follower change between consecutive snapshots of each account beside the
    number of posts the account published in between, i.e. with a post time in
    (previous snapshot time, snapshot time].

    No range join: snapshots and posts form one event list; a window per
    (account, day) counts each snapshot's same-day posts up to its time, and a
    window per account over day summaries gives the posts before each day.  A
    hot account's posts are thus spread over its days, and the per-account
    windows hold one row per day or per snapshot only.  Snapshots without a
    readable time, and posts without owner or time, have no place in a timeline
    and are left out; the first snapshot of an account has no interval (nulls).
    """
    snaps = _distinct_snapshots(snapshots).where(F.col("_t").isNotNull())
    events = snaps.select(
        "username", "_t", "ingestion_date", "followers", F.lit(0).alias("_post")
    ).unionByName(
        posts.where(F.col("owner").isNotNull() & F.col("date").isNotNull()).select(
            F.col("owner").alias("username"),
            F.col("date").alias("_t"),
            F.lit(None).cast("string").alias("ingestion_date"),
            F.lit(None).cast("bigint").alias("followers"),
            F.lit(1).alias("_post"),
        )
    ).withColumn("_day", F.to_date("_t"))

    # Posts at a snapshot's exact time belong to the interval that snapshot closes.
    in_day = Window.partitionBy("username", "_day").orderBy(
        F.col("_t"), F.col("_post").desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_snap = events.withColumn("_in_day", F.sum("_post").over(in_day)).where("_post = 0")

    # Combined map-side: one row per (account, day) per task crosses the shuffle.
    days = events.groupBy("username", "_day").agg(F.sum("_post").alias("_n"))
    before = Window.partitionBy("username").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.select(
        "username", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )

    cum = at_snap.join(days, ["username", "_day"]).withColumn(
        "_cum", F.col("_before") + F.col("_in_day")
    )
    by_user = Window.partitionBy("username").orderBy("_t", "ingestion_date")
    prev_t = F.lag("_t").over(by_user)
    prev_followers = F.lag("followers").over(by_user)
    return cum.select(
        "username", "ingestion_date",
        F.lag("ingestion_date").over(by_user).alias("prev_ingestion_date"),
        "followers",
        prev_followers.alias("prev_followers"),
        (F.col("followers") - prev_followers).alias("delta"),
        (F.col("_cum") - F.lag("_cum").over(by_user)).alias("posts_between"),
        (F.timestamp_diff("MICROSECOND", prev_t, F.col("_t")) / 3.6e9).alias("hours_between"),
    )


def follower_change_vs_posting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's follower change between snapshots against its posting in between."""
    run = inputs(spark, folder)
    return follower_change_vs_posting(run.table("profile_snapshots"), run.table("feed_posts"))


def profile_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 history of (full_name, biography) with validity intervals.

    A version is a maximal run of consecutive snapshots with equal values (null
    equal to null); a change back to earlier values starts a new version.
    """
    snaps = _distinct_snapshots(snapshots)
    by_user = Window.partitionBy("username").orderBy("_t", "ingestion_date")
    prev_name = F.lag("full_name").over(by_user)
    prev_bio = F.lag("biography").over(by_user)
    first = F.row_number().over(by_user) == 1
    changed = first | ~(
        F.col("full_name").eqNullSafe(prev_name) & F.col("biography").eqNullSafe(prev_bio)
    )
    starts = snaps.withColumn("_new", changed).where("_new").select(
        "username", "full_name", "biography", F.col("_t").alias("valid_from")
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("username").orderBy("valid_from"))
    return starts.select(
        "username", "full_name", "biography", "valid_from",
        next_from.alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )


def profile_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each account's display name and biography."""
    return profile_history(inputs(spark, folder).table("profile_snapshots"))


def profile_snapshot(profiles: DataFrame, run_ts: str) -> DataFrame:
    """One dated snapshot row per profile for a scrape run at ``run_ts``."""
    from postlake.functions.time import run_day, run_time_text

    return profiles.select(
        "username", "full_name", "biography", "followers",
        F.col("followees").alias("following"),
        F.col("mediacount").alias("posts"),
        F.lit(run_time_text(run_ts)).alias("ingestion_date"),
        F.concat(F.col("username"), F.lit(f"_{run_day(run_ts)}.json")).alias("file_name"),
    )


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
_SNAP_TIME = (
    "CASE WHEN regexp_full_match(ingestion_date, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?') "
    "THEN TRY_CAST(ingestion_date AS TIMESTAMP) END"
)

LATEST_PROFILES_SQL = f"""
SELECT username, full_name, biography, followers, following, posts, ingestion_date
FROM (SELECT *, row_number() OVER (PARTITION BY username
                                   ORDER BY {_SNAP_TIME} DESC NULLS LAST, ingestion_date DESC) AS rn
      FROM profile_snapshots)
WHERE rn = 1
"""

FOLLOWER_GROWTH_SQL = f"""
WITH s AS (SELECT DISTINCT ON (username, ingestion_date) *, {_SNAP_TIME} AS t
           FROM profile_snapshots)
SELECT username, ingestion_date, followers,
       lag(followers) OVER w AS prev_followers, followers - lag(followers) OVER w AS delta
FROM s WINDOW w AS (PARTITION BY username ORDER BY t NULLS FIRST, ingestion_date)
"""

FOLLOWER_CHANGE_VS_POSTING_SQL = f"""
WITH s AS (SELECT DISTINCT ON (username, ingestion_date) *, {_SNAP_TIME} AS t
           FROM profile_snapshots),
o AS (SELECT username, ingestion_date, followers, t,
             lag(ingestion_date) OVER w AS prev_ingestion_date,
             lag(followers) OVER w AS prev_followers, lag(t) OVER w AS prev_t
      FROM s WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY username ORDER BY t, ingestion_date))
SELECT username, ingestion_date, prev_ingestion_date, followers, prev_followers,
       followers - prev_followers AS delta,
       CASE WHEN prev_t IS NOT NULL THEN
         (SELECT count(*) FROM feed_posts p
          WHERE p.owner = o.username AND p.date > o.prev_t AND p.date <= o.t) END AS posts_between,
       date_diff('microsecond', prev_t, t) / 3600000000.0 AS hours_between
FROM o
"""

PROFILE_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT ON (username, ingestion_date) *, {_SNAP_TIME} AS t
           FROM profile_snapshots),
f AS (SELECT *, row_number() OVER w = 1
                OR full_name IS DISTINCT FROM lag(full_name) OVER w
                OR biography IS DISTINCT FROM lag(biography) OVER w AS new_version
      FROM s WINDOW w AS (PARTITION BY username ORDER BY t NULLS FIRST, ingestion_date)),
v AS (SELECT username, full_name, biography, t AS valid_from FROM f WHERE new_version)
SELECT username, full_name, biography, valid_from,
       lead(valid_from) OVER (PARTITION BY username ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY username ORDER BY valid_from) IS NULL AS is_current
FROM v
"""
