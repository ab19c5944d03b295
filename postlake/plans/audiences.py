"""Accounts and the people around them: reply threads under posts, audiences that
overlap, and the daily table behind account dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import OPENING_MENTION_PATTERN
from postlake.functions.time import snapshot_time
from postlake.operators.overlap import most_similar_sets
from postlake.operators.trees import tree_roots
from postlake.plans.context import start
from postlake.plans.engagement import DEDUP_FEED_COMMENTS_SQL, dedup_feed_comments
from postlake.sinks.layers import stored_copy

#: Accounts that a task compares with as many others.
BLOCK = 100_000


def reply_links(comments: DataFrame) -> DataFrame:
    """``(post_key, id, parent_id)`` for each comment that answers another one.

    A comment that opens with a mention answers the latest earlier comment of the
    mentioned account on the same post.  ``comments`` has one row per comment.
    Comments are ordered within a day, and each day hands on only its last one, so
    no busy post or account is sorted in one task.
    """
    key = ["post_key", "name"]
    at = F.struct("created_at_utc", "id").alias("at")
    opening = F.regexp_extract(F.lower("text"), OPENING_MENTION_PATTERN, 1)
    written = comments.select("post_key", F.lower("owner").alias("name"), at, F.lit(True).alias("written"))
    asking = comments.select("post_key", F.nullif(opening, F.lit("")).alias("name"), at, F.lit(False).alias("written"))
    events = (
        written.unionByName(asking)
        .where("name is not null")
        .withColumn("day", F.to_date("at.created_at_utc"))
        .withColumn("own", F.when(F.col("written"), F.col("at")))
    )
    # At its own place a comment asks before it is written, so that none answers itself.
    within = Window.partitionBy(*key, "day").orderBy("at", "written").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*key, "day").agg(F.max("own").alias("last")).select(
        *key, "day", F.max("last").over(before).alias("handed_on")
    )
    return (
        events.withColumn("same_day", F.max("own").over(within))
        .where("not written")
        .join(days, [*key, "day"])
        .select("post_key", F.col("at.id").alias("id"), F.coalesce("same_day", "handed_on")["id"].alias("parent_id"))
        .where("parent_id is not null")
    )


def comment_threads(comments: DataFrame) -> DataFrame:
    """Each comment's place in the conversation under its post.

    ``parent_id`` is the comment it answers (see ``reply_links``), ``root_id`` the
    one that started the thread, ``depth`` the number of answers from there and
    ``replies`` the number of direct answers.  ``comments`` are observations, of
    which the last of each comment counts.
    """
    current = dedup_feed_comments(comments, ["text", "created_at_utc", "owner"])
    links = stored_copy(reply_links(current), "reply-links")

    def node(column: str):
        return F.struct("post_key", F.col(column).alias("id"))

    found = tree_roots(links.select(node("id").alias("node"), node("parent_id").alias("parent"))).select(
        "node.post_key", "node.id", F.col("root.id").alias("root_id"), "depth"
    )
    answers = links.groupBy("post_key", F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("replies"))
    key = ["post_key", "id"]
    return (
        current.select(*key)
        .join(links, key, "left")
        .join(found, key, "left")
        .join(answers, key, "left")
        .select(
            *key,
            "parent_id",
            F.coalesce("root_id", "id").alias("root_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.coalesce("replies", F.lit(0)).alias("replies"),
        )
    )


def comment_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    """The reply threads under all posts."""
    return comment_threads(start(spark, folder).table("feed_comments"))


def audience_overlap(posts: DataFrame, comments: DataFrame, k: int = 10) -> DataFrame:
    """For each account the ``k`` others whose commenters overlap most with its own.

    An audience is the distinct commenters on an account's posts, without the
    account itself.  ``similarity`` is the share of two audiences' people that are
    in both.  Ties are kept, and pairs that share nobody are left out.

    Accounts are compared as sets of numbered people, as nearly all pairs share someone
    who comments everywhere (see ``most_similar_sets``).
    """
    owners = posts.select("post_key", F.col("owner").alias("account"))
    members = stored_copy(
        dedup_feed_comments(comments, ["owner"])
        .where("owner is not null")
        .select("post_key", F.col("owner").alias("person"))
        .distinct()
        .join(owners, "post_key")
        .where("account != person")
        .select("account", "person")
        .distinct(),
        "audiences",
    )
    # Someone who comments on one account only counts in its size alone.
    people = stored_copy(
        members.groupBy("person").agg(F.count(F.lit(1)).alias("reach")).where("reach > 1")
        .select("person", F.monotonically_increasing_id().alias("member")),
        "commenters",
    )
    audiences = stored_copy(
        members.join(people, "person", "left")
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("size"), F.collect_list("member").alias("members"))
        .withColumn("number", F.monotonically_increasing_id()),
        "audience-members",
    )
    found = most_similar_sets(audiences.where("size(members) > 0").select("number", "size", "members"), k, BLOCK)
    names = audiences.select("number", "account")
    return (
        found.join(names, "number")
        .join(names.toDF("other", "other_account"), "other")
        .select("account", F.col("other_account").alias("other"), "shared", "similarity", "rank")
    )


def audience_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar audiences of each account."""
    run = start(spark, folder)
    return audience_overlap(run.table("feed_posts"), run.table("feed_comments"))


def account_daily_metrics(snapshots: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per account and day from its first to its last activity.

    ``followers`` is the last count known by the end of the day, ``posts`` and
    ``likes`` count the posts of that day, and ``comments`` those written that day
    on any of the account's posts.  Days without activity are filled in from the one
    before, so only active days are joined and sorted.
    """
    current = dedup_feed_comments(comments, ["created_at_utc"])
    received = current.groupBy("post_key", F.to_date("created_at_utc").alias("day")).agg(F.count(F.lit(1)).alias("comments"))
    owners = posts.select("post_key", F.col("owner").alias("account"))
    known = F.struct(snapshot_time("ingestion_date").alias("time"), "ingestion_date", "followers")
    parts = [
        snapshots.select(F.col("username").alias("account"), known.alias("known"))
        .withColumn("day", F.to_date("known.time")),
        posts.select(F.col("owner").alias("account"), F.to_date("date").alias("day"), F.lit(1).alias("posts"), "likes"),
        received.join(owners, "post_key").drop("post_key"),
    ]
    activity = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).where("account is not null and day is not null")
    active = activity.groupBy("account", "day").agg(
        F.max(F.when(F.col("known.followers").isNotNull(), F.col("known"))).alias("known"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("posts", "likes", "comments")),
    )
    by_day = Window.partitionBy("account").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    carried = F.last("known", ignorenulls=True).over(by_day)
    filled = active.select(
        "account", F.col("day").alias("first"), until.alias("until"), carried.alias("known"), "posts", "likes", "comments"
    ).withColumn("day", F.explode(F.sequence("first", "until")))
    return filled.select(
        "account", "day", F.col("known.followers").alias("followers"),
        *(F.when(F.col("day") == F.col("first"), F.col(c)).otherwise(0).alias(c) for c in ("posts", "likes", "comments")),
    )


def account_daily_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Followers, posts, likes and comments of each account and day."""
    run = start(spark, folder)
    return account_daily_metrics(run.table("profile_snapshots"), run.table("feed_posts"), run.table("feed_comments"))


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
COMMENT_THREADS_SQL = f"""
WITH RECURSIVE c AS MATERIALIZED (
  SELECT post_key, id, created_at_utc AS at, lower(owner) AS name,
         nullif(regexp_extract(lower(text), '^[\\s\\pZ]*@([a-z0-9_]+(?:\\.[a-z0-9_]+)*)', 1), '') AS target
  FROM ({DEDUP_FEED_COMMENTS_SQL})
),
link AS MATERIALIZED (
  SELECT a.post_key, a.id, arg_max(b.id, (b.at, b.id)) AS parent_id
  FROM c a JOIN c b ON a.post_key = b.post_key AND b.name = a.target AND (b.at, b.id) < (a.at, a.id)
  GROUP BY ALL
),
thread AS (
  SELECT post_key, id, id AS root_id, 0 AS depth FROM c ANTI JOIN link USING (post_key, id)
  UNION ALL
  SELECT link.post_key, link.id, root_id, depth + 1
  FROM link JOIN thread ON link.post_key = thread.post_key AND link.parent_id = thread.id
)
SELECT post_key, id, parent_id, root_id, depth, coalesce(replies, 0) AS replies
FROM thread LEFT JOIN link USING (post_key, id)
LEFT JOIN (SELECT post_key, parent_id AS id, count(*) AS replies FROM link GROUP BY ALL) USING (post_key, id)
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH m AS MATERIALIZED (
  SELECT DISTINCT p.owner AS account, c.owner AS person
  FROM ({DEDUP_FEED_COMMENTS_SQL}) c JOIN feed_posts p USING (post_key) WHERE p.owner != c.owner
),
size AS (SELECT account, count(*) AS people FROM m GROUP BY account),
pair AS (
  SELECT a.account, b.account AS other, count(*) AS shared
  FROM m a JOIN m b ON a.person = b.person AND a.account != b.account GROUP BY ALL
)
SELECT account, other, shared, shared / (s.people + o.people - shared) AS similarity,
       rank() OVER (PARTITION BY account ORDER BY shared / (s.people + o.people - shared) DESC)::INT AS rank
FROM pair JOIN size s USING (account) JOIN size o ON o.account = other
QUALIFY rank <= 10
"""

ACCOUNT_DAILY_METRICS_SQL = f"""
WITH s AS (
  SELECT username AS account, try_cast(ingestion_date AS TIMESTAMP) AS seen, ingestion_date, followers FROM profile_snapshots
),
c AS (SELECT p.owner AS account, d.created_at_utc::DATE AS day FROM ({DEDUP_FEED_COMMENTS_SQL}) d JOIN feed_posts p USING (post_key)),
activity AS (
  SELECT account, seen::DATE AS day FROM s UNION ALL SELECT owner, date::DATE FROM feed_posts UNION ALL SELECT account, day FROM c
),
spine AS (
  SELECT account, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM activity GROUP BY account
)
SELECT account, day,
       (SELECT arg_max(followers, (seen, ingestion_date)) FROM s
        WHERE s.account = spine.account AND seen::DATE <= spine.day AND followers IS NOT NULL) AS followers,
       (SELECT count(*) FROM feed_posts p WHERE p.owner = spine.account AND p.date::DATE = spine.day) AS posts,
       (SELECT coalesce(sum(likes), 0)::BIGINT FROM feed_posts p WHERE p.owner = spine.account AND p.date::DATE = spine.day) AS likes,
       (SELECT count(*) FROM c WHERE c.account = spine.account AND c.day = spine.day) AS comments
FROM spine
"""
