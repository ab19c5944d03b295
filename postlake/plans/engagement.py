"""Comment and account engagement analytics over the scraped feeds.

Comment observations are first resolved to one current row per comment
(``dedup_feed_comments``), with an aggregate that combines map-side, so the
hot post's re-scrapes are reduced before the shuffle.  Comments are
pre-aggregated per post before they meet the post table, so the join carries
one row per post (or per post and commenter) rather than every comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import caption_mentions, emoji, words
from postlake.functions.time import ntz_to_epoch
from postlake.operators.latest import first_and_last
from postlake.operators.quantiles import exact_quantiles
from postlake.operators.sequences import number_runs, with_previous
from postlake.operators.ranking import top_with_ties
from postlake.plans.context import inputs

COMMENT_VALUES = ["text", "created_at_utc", "owner", "likes_count"]


def dedup_feed_comments(comments: DataFrame, values: list[str] = COMMENT_VALUES) -> DataFrame:
    """One row per (post_key, id): first position, last ``values``, times seen.

    Only the columns named in ``values`` are read, so name those you use.
    """
    return first_and_last(comments, ["post_key", "id"], "seq", values, "n_seen")


def dedup_feed_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Re-scraped and repeated comment observations resolved to one row per comment."""
    return dedup_feed_comments(inputs(spark, folder).table("feed_comments"))


def stored_per_post(comments: DataFrame) -> DataFrame:
    """Distinct comment ids per post key."""
    return comments.groupBy("post_key").agg(F.count_distinct("id").alias("stored"))


def reported_vs_stored_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Reported comment count against distinct comments collected, per post."""
    stored = stored_per_post(comments)
    return posts.join(stored, "post_key", "left").select(
        "post_key",
        F.col("comments").alias("reported"),
        F.coalesce("stored", F.lit(0)).alias("stored"),
        (F.col("comments") - F.coalesce("stored", F.lit(0))).alias("gap"),
    )


def reported_vs_stored_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's reported comment count against the comments collected."""
    run = inputs(spark, folder)
    return reported_vs_stored_comments(run.table("feed_posts"), run.table("feed_comments"))


def top_posts_per_account(posts: DataFrame, k: int = 3) -> DataFrame:
    """Each owner's ``k`` most liked posts, ties kept."""
    eligible = posts.where(F.col("likes").isNotNull() & F.col("owner").isNotNull())
    return top_with_ties(eligible, ["owner"], "likes", k).select(
        "owner", "post_key", "likes", "rank"
    )


def top_posts_per_account_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's three most liked posts, keeping ties."""
    return top_posts_per_account(inputs(spark, folder).table("feed_posts"))


def account_engagement(profiles: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per profile: posts, likes, distinct comments and distinct commenters."""
    post_stats = posts.groupBy("owner").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").alias("total_likes"),
        F.avg("likes").alias("avg_likes"),
    )
    owners = posts.select("post_key", "owner")
    per_post = stored_per_post(comments)
    comment_stats = (
        per_post.join(owners, "post_key").groupBy("owner").agg(F.sum("stored").alias("comments"))
    )
    commenter_stats = (
        comments.where(F.col("owner").isNotNull())
        .select("post_key", F.col("owner").alias("commenter"))
        .distinct()
        .join(owners, "post_key")
        .groupBy("owner")
        .agg(F.count_distinct("commenter").alias("commenters"))
    )
    p = profiles.select("username", "followers")
    return (
        p.join(post_stats, p.username == post_stats.owner, "left").drop("owner")
        .join(comment_stats, F.col("username") == comment_stats.owner, "left").drop("owner")
        .join(commenter_stats, F.col("username") == commenter_stats.owner, "left").drop("owner")
        .select(
            "username",
            "followers",
            F.coalesce("posts", F.lit(0)).alias("posts"),
            F.coalesce("total_likes", F.lit(0)).cast("long").alias("total_likes"),
            "avg_likes",
            F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
            F.coalesce("commenters", F.lit(0)).alias("commenters"),
        )
    )


def account_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's posting and engagement summary."""
    run = inputs(spark, folder)
    return account_engagement(
        run.table("profiles"), run.table("feed_posts"), run.table("feed_comments")
    )


def engagement_rate(posts: DataFrame, comments: DataFrame, profiles: DataFrame) -> DataFrame:
    """(likes + distinct collected comments) / followers per post of a known account."""
    stored = stored_per_post(comments)
    p = profiles.select(F.col("username").alias("owner"), "followers")
    joined = posts.join(p, "owner").join(stored, "post_key", "left")
    rate = F.when(
        F.col("likes").isNotNull() & F.col("followers").isNotNull() & (F.col("followers") != 0),
        (F.col("likes") + F.coalesce("stored", F.lit(0))).cast("double") / F.col("followers"),
    )
    return joined.select(
        "post_key", "owner", "likes",
        F.coalesce("stored", F.lit(0)).alias("stored"),
        "followers", rate.alias("rate"),
    )


def engagement_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's likes plus collected comments per follower of its account."""
    run = inputs(spark, folder)
    return engagement_rate(run.table("feed_posts"), run.table("feed_comments"), run.table("profiles"))


def weekly_hour_activity(posts: DataFrame) -> DataFrame:
    """Posts, mean likes and videos by weekday (1 = Monday) and hour."""
    dated = posts.where(F.col("date").isNotNull())
    is_video = F.col("video_url").isNotNull() & (F.col("video_url") != "")
    return dated.groupBy(
        (F.weekday("date") + 1).cast("int").alias("weekday"),
        F.hour("date").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("likes").alias("avg_likes"),
        F.count(F.when(is_video, 1)).alias("videos"),
    )


def weekly_hour_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """When accounts post and how those posts perform, by weekday and hour."""
    return weekly_hour_activity(inputs(spark, folder).table("feed_posts"))


def first_comment_latency(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Seconds from each post's time to its first comment (may be negative)."""
    first = comments.groupBy("post_key").agg(F.min("created_at_utc").alias("first_comment_at"))
    return posts.join(first, "post_key").select(
        "post_key",
        "first_comment_at",
        (ntz_to_epoch("first_comment_at") - ntz_to_epoch("date")).alias("latency_seconds"),
    )


def first_comment_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    """How quickly each post receives its first comment."""
    run = inputs(spark, folder)
    return first_comment_latency(run.table("feed_posts"), run.table("feed_comments"))


def comment_sessions(comments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each commenter's activity split into sessions at silences longer than
    ``gap_minutes``; equal times stay together.

    Ordering is done per commenter and day, with day summaries carrying the
    previous time and the session count across days, so a very active
    commenter is never sorted in a single task.
    """
    cur = dedup_feed_comments(comments, ["owner", "created_at_utc"]).where(
        F.col("owner").isNotNull() & F.col("created_at_utc").isNotNull()
    ).select("owner", "post_key", "created_at_utc")
    prev = with_previous(cur, ["owner"], "created_at_utc", "_prev", strict=True)
    gap = ntz_to_epoch("created_at_utc") - ntz_to_epoch("_prev")
    flagged = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (gap > gap_minutes * 60), 1).otherwise(0)
    )
    numbered = number_runs(flagged, ["owner"], "created_at_utc", "_start", "_session")
    return numbered.groupBy("owner", "_session").agg(
        F.min("created_at_utc").alias("session_start"),
        F.max("created_at_utc").alias("session_end"),
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("post_key").alias("posts"),
    ).drop("_session")


def comment_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Commenter sessions separated by more than thirty minutes of silence."""
    return comment_sessions(inputs(spark, folder).table("feed_comments"))


def _comments_on_posts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Current comments with the post owner, unknown posts and null names skipped."""
    cur = dedup_feed_comments(comments, ["owner"]).where(F.col("owner").isNotNull())
    owners = posts.where(F.col("owner").isNotNull()).select(
        "post_key", F.col("owner").alias("account")
    )
    return cur.select("post_key", "id", F.col("owner").alias("commenter")).join(owners, "post_key")


def top_commenters(posts: DataFrame, comments: DataFrame, k: int = 5) -> DataFrame:
    """Each account's ``k`` most active commenters on its posts, ties kept."""
    counts = (
        _comments_on_posts(posts, comments)
        .groupBy("account", "commenter")
        .agg(F.count(F.lit(1)).alias("comments"))
    )
    return top_with_ties(counts, ["account"], "comments", k).select(
        "account", "commenter", "comments", "rank"
    )


def top_commenters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's five most active commenters, keeping ties."""
    run = inputs(spark, folder)
    return top_commenters(run.table("feed_posts"), run.table("feed_comments"))


def cross_account_commenters(posts: DataFrame, comments: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Commenters active on at least ``min_accounts`` other accounts' posts."""
    others = _comments_on_posts(posts, comments).where(F.col("account") != F.col("commenter"))
    return (
        others.groupBy("commenter")
        .agg(
            F.count_distinct("account").alias("accounts"),
            F.count(F.lit(1)).alias("comments"),
        )
        .where(F.col("accounts") >= min_accounts)
    )


def cross_account_commenters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Commenters active across several accounts."""
    run = inputs(spark, folder)
    return cross_account_commenters(run.table("feed_posts"), run.table("feed_comments"))


def comment_daily_growth(comments: DataFrame) -> DataFrame:
    """Per post and UTC day: new comments and the running total."""
    daily = (
        dedup_feed_comments(comments, ["created_at_utc"])
        .where(F.col("created_at_utc").isNotNull())
        .groupBy("post_key", F.to_date("created_at_utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_comments"))
    )
    running = Window.partitionBy("post_key").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative", F.sum("new_comments").over(running))


def comment_daily_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's comment growth day by day with running totals."""
    return comment_daily_growth(inputs(spark, folder).table("feed_comments"))


def commenter_reach(comments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per post: distinct commenters, those with a profile, and their followers."""
    pairs = comments.where(F.col("owner").isNotNull()).select("post_key", "owner").distinct()
    p = profiles.select(F.col("username").alias("owner"), "followers", F.lit(1).alias("_known"))
    per_post = pairs.join(p, "owner", "left").groupBy("post_key").agg(
        F.count(F.lit(1)).alias("commenters"),
        F.count("_known").alias("known"),
        F.coalesce(F.sum("followers"), F.lit(0)).cast("long").alias("reach"),
    )
    all_posts = comments.select("post_key").distinct()
    return all_posts.join(per_post, "post_key", "left").select(
        "post_key",
        F.coalesce("commenters", F.lit(0)).alias("commenters"),
        F.coalesce("known", F.lit(0)).alias("known"),
        F.coalesce("reach", F.lit(0)).cast("long").alias("reach"),
    )


def commenter_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's secondary audience: followers of the known accounts that commented."""
    run = inputs(spark, folder)
    return commenter_reach(run.table("feed_comments"), run.table("profiles"))


def comment_mentions(comments: DataFrame) -> DataFrame:
    """Edges from commenter to the accounts tagged in their comments."""
    cur = dedup_feed_comments(comments).where(F.col("text").isNotNull())
    occ = cur.select(
        F.col("owner").alias("commenter"),
        "post_key",
        "id",
        F.explode(caption_mentions("text")).alias("mentioned"),
    )
    return occ.groupBy("commenter", "mentioned").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("post_key", "id").alias("comments"),
    )


def comment_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts tagged inside comments, as commenter-to-account edges."""
    return comment_mentions(inputs(spark, folder).table("feed_comments"))


def comment_word_counts(comments: DataFrame) -> DataFrame:
    """Word occurrences and distinct comments per word (NFKC, lower-cased)."""
    cur = dedup_feed_comments(comments, ["text"]).where(F.col("text").isNotNull())
    # Each comment is one row, so counting the rows whose list has a word needs no shuffle by word and comment.
    different = F.when(F.col("post_key").isNotNull() & F.col("id").isNotNull(), F.array_distinct("every"))
    lists = (
        cur.select("post_key", "id", words("text").alias("every"))
        .select("every", different.alias("different"))
        .unpivot([], ["every", "different"], "list", "words")
    )
    return lists.select("list", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(F.col("list") == "every").alias("occurrences"),
        F.count_if(F.col("list") == "different").alias("comments"),
    )


def comment_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words used in comments, case and Unicode form folded."""
    return comment_word_counts(inputs(spark, folder).table("feed_comments"))


def emoji_counts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Emoji occurrences and distinct texts per source (comment or caption)."""
    cur = dedup_feed_comments(comments).where(F.col("text").isNotNull())
    from_comments = cur.select(
        F.lit("comment").alias("source"),
        F.concat_ws("\u0000", "post_key", F.col("id").cast("string")).alias("text_key"),
        F.explode(emoji("text")).alias("emoji"),
    )
    from_captions = posts.where(F.col("caption").isNotNull()).select(
        F.lit("caption").alias("source"),
        F.col("post_key").alias("text_key"),
        F.explode(emoji("caption")).alias("emoji"),
    )
    return from_comments.unionByName(from_captions).groupBy("source", "emoji").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("text_key").alias("texts"),
    )


def emoji_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Emoji used in comments and captions."""
    run = inputs(spark, folder)
    return emoji_counts(run.table("feed_comments"), run.table("feed_posts"))


def account_activity_gaps(posts: DataFrame) -> DataFrame:
    """Per owner: posts, first and last post and the longest silence in seconds.

    Consecutive posts are paired per owner and day, with day summaries for the
    pairs that span days, so large accounts are not sorted in one task.
    """
    dated = posts.where(F.col("owner").isNotNull() & F.col("date").isNotNull()).select(
        "owner", "date"
    )
    paired = with_previous(dated, ["owner"], "date", "_prev")
    return paired.groupBy("owner").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("date").alias("first_post"),
        F.max("date").alias("last_post"),
        F.max(ntz_to_epoch("date") - ntz_to_epoch("_prev")).alias("longest_gap_seconds"),
    )


def account_activity_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's posting rhythm."""
    return account_activity_gaps(inputs(spark, folder).table("feed_posts"))


def like_percentiles_exact(posts: DataFrame) -> DataFrame:
    """Per owner: count, exact interpolated median and 90th percentile, maximum.

    Computed with ``operators.quantiles.exact_quantiles``, which spreads a large
    account's values over many tasks instead of buffering them in one.
    """
    eligible = posts.where(F.col("owner").isNotNull() & F.col("likes").isNotNull())
    out = exact_quantiles(eligible, "owner", "likes", [0.5, 0.9])
    return out.select(
        "owner", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"),
        F.col("max_value").alias("max_likes"),
    )


def like_percentiles_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's exact like distribution."""
    return like_percentiles_exact(inputs(spark, folder).table("feed_posts"))


def like_outliers(posts: DataFrame, min_posts: int = 5, threshold: float = 3.0) -> DataFrame:
    """Posts whose log-likes lie more than ``threshold`` population standard
    deviations from their owner's mean (owners with ``min_posts`` or more)."""
    eligible = posts.where(F.col("owner").isNotNull() & F.col("likes").isNotNull()).select(
        "post_key", "owner", "likes", F.log1p(F.col("likes").cast("double")).alias("x")
    )
    stats = (
        eligible.groupBy("owner")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
        .where((F.col("n") >= min_posts) & (F.col("s") > 0))
    )
    scored = eligible.join(stats, "owner").select(
        "post_key", "owner", "likes", ((F.col("x") - F.col("m")) / F.col("s")).alias("z")
    )
    return scored.where(F.abs("z") > threshold)


def like_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose likes are unusual for their own account."""
    return like_outliers(inputs(spark, folder).table("feed_posts"))


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
_DEDUP_CTE = """
dd AS (
  SELECT post_key, id, first_seq, text, created_at_utc, owner, likes_count, n_seen
  FROM (SELECT *, row_number() OVER (PARTITION BY post_key, id ORDER BY seq DESC) AS rn,
               min(seq) OVER (PARTITION BY post_key, id) AS first_seq,
               count(*) OVER (PARTITION BY post_key, id) AS n_seen
        FROM feed_comments)
  WHERE rn = 1)
"""

DEDUP_FEED_COMMENTS_SQL = f"WITH {_DEDUP_CTE} SELECT * FROM dd"

REPORTED_VS_STORED_COMMENTS_SQL = """
WITH s AS (SELECT post_key, count(DISTINCT id) AS stored FROM feed_comments GROUP BY post_key)
SELECT p.post_key, p.comments AS reported, coalesce(s.stored, 0) AS stored,
       p.comments - coalesce(s.stored, 0) AS gap
FROM feed_posts p LEFT JOIN s USING (post_key)
"""

TOP_POSTS_PER_ACCOUNT_SQL = """
SELECT owner, post_key, likes, rank FROM (
  SELECT owner, post_key, likes,
         CAST(rank() OVER (PARTITION BY owner ORDER BY likes DESC) AS INTEGER) AS rank
  FROM feed_posts WHERE likes IS NOT NULL AND owner IS NOT NULL)
WHERE rank <= 3
"""

ACCOUNT_ENGAGEMENT_SQL = """
WITH ps AS (SELECT owner, count(*) AS posts, sum(likes) AS total_likes, avg(likes) AS avg_likes
            FROM feed_posts GROUP BY owner),
cs AS (SELECT p.owner, count(DISTINCT (c.post_key, c.id)) AS comments,
              count(DISTINCT c.owner) AS commenters
       FROM feed_comments c JOIN feed_posts p USING (post_key) GROUP BY p.owner)
SELECT pr.username, pr.followers, coalesce(ps.posts, 0) AS posts,
       coalesce(ps.total_likes, 0)::BIGINT AS total_likes, ps.avg_likes,
       coalesce(cs.comments, 0) AS comments, coalesce(cs.commenters, 0) AS commenters
FROM profiles pr LEFT JOIN ps ON ps.owner = pr.username LEFT JOIN cs ON cs.owner = pr.username
"""

ENGAGEMENT_RATE_SQL = """
WITH s AS (SELECT post_key, count(DISTINCT id) AS stored FROM feed_comments GROUP BY post_key)
SELECT p.post_key, p.owner, p.likes, coalesce(s.stored, 0) AS stored, pr.followers,
       CASE WHEN p.likes IS NOT NULL AND pr.followers IS NOT NULL AND pr.followers <> 0
            THEN (p.likes + coalesce(s.stored, 0))::DOUBLE / pr.followers END AS rate
FROM feed_posts p JOIN profiles pr ON pr.username = p.owner LEFT JOIN s USING (post_key)
"""

WEEKLY_HOUR_ACTIVITY_SQL = """
SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour,
       count(*) AS posts, avg(likes) AS avg_likes,
       count(*) FILTER (WHERE video_url IS NOT NULL AND video_url <> '') AS videos
FROM feed_posts WHERE date IS NOT NULL GROUP BY 1, 2
"""

FIRST_COMMENT_LATENCY_SQL = """
WITH f AS (SELECT post_key, min(created_at_utc) AS first_comment_at FROM feed_comments GROUP BY post_key)
SELECT p.post_key, f.first_comment_at,
       epoch(f.first_comment_at)::BIGINT - epoch(p.date)::BIGINT AS latency_seconds
FROM feed_posts p JOIN f USING (post_key)
"""

COMMENT_SESSIONS_SQL = f"""
WITH {_DEDUP_CTE},
c AS (SELECT * FROM dd WHERE owner IS NOT NULL AND created_at_utc IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at_utc) OVER w IS NULL
                       OR epoch(created_at_utc) - epoch(lag(created_at_utc) OVER w) > 1800
                     THEN 1 ELSE 0 END AS st
      FROM c WINDOW w AS (PARTITION BY owner ORDER BY created_at_utc)),
s AS (SELECT *, sum(st) OVER (PARTITION BY owner ORDER BY created_at_utc
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT owner, min(created_at_utc) AS session_start, max(created_at_utc) AS session_end,
       count(*) AS comments, count(DISTINCT post_key) AS posts
FROM s GROUP BY owner, sid
"""

_ON_POSTS_CTE = f"""
{_DEDUP_CTE},
cp AS (SELECT dd.post_key, dd.id, dd.owner AS commenter, p.owner AS account
       FROM dd JOIN feed_posts p USING (post_key)
       WHERE dd.owner IS NOT NULL AND p.owner IS NOT NULL)
"""

TOP_COMMENTERS_SQL = f"""
WITH {_ON_POSTS_CTE},
n AS (SELECT account, commenter, count(*) AS comments FROM cp GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY account ORDER BY comments DESC) AS INTEGER) AS rank FROM n)
WHERE rank <= 5
"""

CROSS_ACCOUNT_COMMENTERS_SQL = f"""
WITH {_ON_POSTS_CTE}
SELECT commenter, count(DISTINCT account) AS accounts, count(*) AS comments
FROM cp WHERE account <> commenter GROUP BY commenter HAVING count(DISTINCT account) >= 2
"""

COMMENT_DAILY_GROWTH_SQL = f"""
WITH {_DEDUP_CTE},
d AS (SELECT post_key, CAST(created_at_utc AS DATE) AS day, count(*) AS new_comments
      FROM dd WHERE created_at_utc IS NOT NULL GROUP BY 1, 2)
SELECT post_key, day, new_comments,
       sum(new_comments) OVER (PARTITION BY post_key ORDER BY day)::BIGINT AS cumulative
FROM d
"""

COMMENTER_REACH_SQL = """
WITH pairs AS (SELECT DISTINCT post_key, owner FROM feed_comments WHERE owner IS NOT NULL),
k AS (SELECT pairs.post_key, pairs.owner, pr.followers, pr.username IS NOT NULL AS known
      FROM pairs LEFT JOIN profiles pr ON pr.username = pairs.owner),
agg AS (SELECT post_key, count(*) AS commenters, count(*) FILTER (WHERE known) AS known,
               coalesce(sum(followers), 0)::BIGINT AS reach FROM k GROUP BY post_key)
SELECT a.post_key, coalesce(agg.commenters, 0) AS commenters, coalesce(agg.known, 0) AS known,
       coalesce(agg.reach, 0)::BIGINT AS reach
FROM (SELECT DISTINCT post_key FROM feed_comments) a LEFT JOIN agg USING (post_key)
"""

COMMENT_MENTIONS_SQL = fr"""
WITH {_DEDUP_CTE},
m AS (SELECT owner AS commenter, post_key, id,
             unnest(regexp_extract_all(lower(text),
                    '(?:^|[^\p{{L}}\p{{N}}_])@([a-z0-9_]+(?:\.[a-z0-9_]+)*)', 1)) AS mentioned
      FROM dd WHERE text IS NOT NULL)
SELECT commenter, mentioned, count(*) AS occurrences, count(DISTINCT (post_key, id)) AS comments
FROM m GROUP BY 1, 2
"""

EMOJI_COUNTS_SQL = fr"""
WITH {_DEDUP_CTE},
e AS (SELECT 'comment' AS source, post_key || chr(0) || CAST(id AS VARCHAR) AS text_key,
             unnest(regexp_extract_all(text, '([\x{{1F300}}-\x{{1FAFF}}\x{{2600}}-\x{{27BF}}])', 1)) AS emoji
      FROM dd WHERE text IS NOT NULL
      UNION ALL
      SELECT 'caption', post_key,
             unnest(regexp_extract_all(caption, '([\x{{1F300}}-\x{{1FAFF}}\x{{2600}}-\x{{27BF}}])', 1))
      FROM feed_posts WHERE caption IS NOT NULL)
SELECT source, emoji, count(*) AS occurrences, count(DISTINCT text_key) AS texts
FROM e GROUP BY 1, 2
"""

ACCOUNT_ACTIVITY_GAPS_SQL = """
WITH d AS (SELECT owner, date, epoch(date)::BIGINT - epoch(lag(date) OVER (PARTITION BY owner ORDER BY date))::BIGINT AS gap
           FROM feed_posts WHERE owner IS NOT NULL AND date IS NOT NULL)
SELECT owner, count(*) AS posts, min(date) AS first_post, max(date) AS last_post,
       max(gap) AS longest_gap_seconds
FROM d GROUP BY owner
"""

LIKE_PERCENTILES_EXACT_SQL = """
SELECT owner, count(*) AS n, quantile_cont(likes, 0.5) AS p50, quantile_cont(likes, 0.9) AS p90,
       max(likes) AS max_likes
FROM feed_posts WHERE owner IS NOT NULL AND likes IS NOT NULL GROUP BY owner
"""

LIKE_OUTLIERS_SQL = """
WITH e AS (SELECT post_key, owner, likes, ln(1 + likes) AS x FROM feed_posts
           WHERE owner IS NOT NULL AND likes IS NOT NULL),
s AS (SELECT owner, count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM e GROUP BY owner)
SELECT e.post_key, e.owner, e.likes, (e.x - s.m) / s.s AS z
FROM e JOIN s USING (owner)
WHERE s.n >= 5 AND s.s > 0 AND abs((e.x - s.m) / s.s) > 3
"""
