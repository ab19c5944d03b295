"""What brings an audience and keeps it: answers to comments, people who come
back, mentions that bring new ones, and hashtags and posts that do well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators.quantiles import exact_quantiles
from postlake.plans.audiences import reply_links
from postlake.plans.bronze import CURRENT_CTE, current_versions
from postlake.plans.captions import HASHTAGS_CTE, MENTIONS_CTE
from postlake.plans.context import inputs, start
from postlake.plans.engagement import DEDUP_FEED_COMMENTS_SQL, dedup_feed_comments
from postlake.functions.text import caption_hashtags, caption_mentions
from postlake.sinks.layers import stored_copy


def _owners(posts: DataFrame) -> DataFrame:
    return posts.where("owner is not null").select("post_key", F.col("owner").alias("account"))


def _seconds(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 1e6


def account_reply_times(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How many of the comments it gets an account answers, and its median time to do so.

    A comment counts as answered when the account's own comment is a reply to it (see
    ``audiences.reply_links``); the earliest such reply sets the time.
    """
    said = stored_copy(
        dedup_feed_comments(comments, ["text", "created_at_utc", "owner"]).join(_owners(posts), "post_key"),
        "comments-by-account",
    )
    key = ["post_key", "id"]
    own = said.where("owner = account").select(*key, F.col("created_at_utc").alias("at"))
    answers = (
        reply_links(said).join(own, key).groupBy("post_key", F.col("parent_id").alias("id")).agg(F.min("at").alias("answered_at"))
    )
    received = stored_copy(
        said.where("owner != account")
        .join(answers, key, "left")
        .select("account", _seconds("created_at_utc", "answered_at").alias("seconds")),
        "received-comments",
    )
    median = exact_quantiles(received, "account", "seconds", [0.5]).select("account", F.col("q0").alias("median_seconds"))
    counts = received.groupBy("account").agg(F.count(F.lit(1)).alias("received"), F.count("seconds").alias("answered"))
    return counts.join(median, "account", "left").select(
        "account", "received", "answered", (F.col("answered") / F.col("received")).alias("answered_share"), "median_seconds"
    )


def account_reply_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many comments each account answers, and how fast."""
    run = start(spark, folder)
    return account_reply_times(run.table("feed_posts"), run.table("feed_comments"))


def commenter_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How many of an account's new commenters of a month comment again in each later month.

    Months without any of them are included, up to the latest month of all comments.
    People are reduced to one row for each month before anything is joined.
    """
    month = F.to_date(F.date_trunc("month", "created_at_utc")).alias("month")
    active = (
        dedup_feed_comments(comments, ["created_at_utc", "owner"])
        .select("post_key", F.col("owner").alias("person"), month)
        .distinct()
        .join(_owners(posts), "post_key")
        .where("person != account and month is not null")
        .select("account", "person", "month")
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("account", "person")).alias("cohort")
    returns = stored_copy(
        active.select("account", "month", cohort).groupBy("account", "cohort", "month").agg(F.count(F.lit(1)).alias("returned")),
        "returning-commenters",
    )
    latest = returns.agg(F.max("month")).first()[0]
    months = F.explode(F.sequence("cohort", F.lit(latest).cast("date"), F.expr("interval 1 month")))
    calendar = returns.where("month = cohort").select("account", "cohort", F.col("returned").alias("commenters"), months.alias("month"))
    returned = F.coalesce("returned", F.lit(0))
    return calendar.join(returns, ["account", "cohort", "month"], "left").select(
        "account",
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_later"),
        "commenters",
        returned.alias("returned"),
        (returned / F.col("commenters")).alias("returned_share"),
    )


def commenter_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's new commenters by month, and how many come back later."""
    run = start(spark, folder)
    return commenter_retention(run.table("feed_posts"), run.table("feed_comments"))


def mention_audience_gain(posts: DataFrame, comments: DataFrame, days: int = 30) -> DataFrame:
    """How many of a post's commenters a mention brings to the mentioned account.

    ``audience`` are the people who comment on the mentioning post, ``fresh`` those
    who hadn't commented on the mentioned account before, and ``gained`` those of
    them who do so within ``days`` days after.  A person's first comment on each post
    and account is enough to tell.
    """
    first = F.min("created_at_utc")
    visits = stored_copy(
        dedup_feed_comments(comments, ["created_at_utc", "owner"])
        .where("owner is not null")
        .groupBy("post_key", F.col("owner").alias("person"))
        .agg(first.alias("created_at_utc")),
        "first-comments",
    )
    owners = _owners(posts)
    known = visits.join(owners, "post_key").groupBy(F.col("account").alias("mentioned"), "person").agg(first.alias("known_since"))
    mentions = (
        posts.select("post_key", F.col("owner").alias("account"), F.explode(F.array_distinct(caption_mentions("caption"))).alias("mentioned"))
        .where("not mentioned <=> account")
        .join(owners.select(F.col("account").alias("mentioned")).distinct(), "mentioned", "left_semi")
    )
    outside = ~F.col("person").eqNullSafe(F.col("account")) & (F.col("person") != F.col("mentioned"))
    is_fresh = outside & F.coalesce(F.col("known_since") > F.col("created_at_utc"), F.lit(True))
    is_gained = is_fresh & (F.col("known_since") <= F.col("created_at_utc") + F.expr(f"interval {int(days)} days"))
    return (
        mentions.join(visits, "post_key", "left")
        .join(known, ["mentioned", "person"], "left")
        .groupBy("post_key", "account", "mentioned")
        .agg(*(F.count_if(c).alias(name) for name, c in (("audience", outside), ("fresh", is_fresh), ("gained", is_gained))))
    )


def mention_audience_gain_job(spark: SparkSession, folder: str) -> DataFrame:
    """New commenters that each mention brings the mentioned account."""
    run = start(spark, folder)
    return mention_audience_gain(run.table("feed_posts"), run.table("feed_comments"))


def hashtag_like_lift(posts: DataFrame) -> DataFrame:
    """How far posts with a hashtag exceed their account's usual likes.

    ``lift`` is the geometric mean of (1 + likes) over the account's own, so big
    accounts don't decide it: 1 means the usual likes.  Posts are added up for each
    hashtag and account first, and only these sums meet the accounts' means.
    """
    rated = posts.where("owner is not null and likes is not null").select(
        F.col("owner").alias("account"), F.log1p("likes").alias("x"), "caption"
    )
    usual = rated.groupBy("account").agg(F.avg("x").alias("usual"))
    used = (
        rated.select("account", "x", F.explode(F.array_distinct(caption_hashtags("caption"))).alias("hashtag"))
        .groupBy("hashtag", "account")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"))
    )
    return (
        used.join(usual, "account")
        .groupBy("hashtag")
        .agg(
            F.sum("n").alias("posts"),
            F.count(F.lit(1)).alias("accounts"),
            F.exp(F.sum(F.col("x") - F.col("n") * F.col("usual")) / F.sum("n")).alias("lift"),
        )
    )


def hashtag_like_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags by the likes they go with, against each account's usual ones."""
    return hashtag_like_lift(inputs(spark, folder).table("feed_posts"))


def post_engagement_velocity(bronze: DataFrame) -> DataFrame:
    """Likes and collected comments per hour of each current post's age when it was stored.

    Rates are null for posts without a date or with one after that time.
    """
    results = F.col("results")
    ids = F.array_distinct(F.array_compact(F.transform(results["comments"], lambda c: c["comment_id"])))
    slim = F.struct(results["date"].alias("date"), results["likes"].alias("likes"),
                    F.coalesce(F.array_size(ids), F.lit(0)).cast("long").alias("comments"))
    aged = current_versions(bronze, slim).select(
        "id", ((F.col("version_ts") - F.col("results.date")) / 3600).alias("hours"), "results.likes", "results.comments"
    )

    def rate(column: str) -> Column:
        return F.when(F.col("hours") > 0, F.col(column) / F.col("hours")).alias(f"{column}_per_hour")

    return aged.select("*", rate("likes"), rate("comments"))


def post_engagement_velocity_job(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each post gathers likes and comments."""
    return post_engagement_velocity(inputs(spark, folder).table("bronze_posts"))


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
ACCOUNT_REPLY_TIMES_SQL = f"""
WITH c AS MATERIALIZED (
  SELECT d.post_key, d.id, d.created_at_utc AS at, d.owner, p.owner AS account,
         nullif(regexp_extract(lower(text), '^[\\s\\pZ]*@([a-z0-9_]+(?:\\.[a-z0-9_]+)*)', 1), '') AS target
  FROM ({DEDUP_FEED_COMMENTS_SQL}) d JOIN feed_posts p USING (post_key) WHERE p.owner IS NOT NULL
),
link AS (
  SELECT a.post_key, a.at, arg_max(b.id, (b.at, b.id)) AS id
  FROM c a JOIN c b ON a.post_key = b.post_key AND lower(b.owner) = a.target AND (b.at, b.id) < (a.at, a.id)
  WHERE a.owner = a.account GROUP BY a.post_key, a.id, a.at
),
r AS (
  SELECT account, (SELECT min(epoch_us(link.at)) FROM link WHERE link.post_key = c.post_key AND link.id = c.id) - epoch_us(c.at) AS us
  FROM c WHERE owner <> account
)
SELECT account, count(*) AS received, count(us) AS answered, count(us) / count(*) AS answered_share,
       quantile_cont(us / 1e6, 0.5) AS median_seconds
FROM r GROUP BY account
"""

COMMENTER_RETENTION_SQL = f"""
WITH a AS MATERIALIZED (
  SELECT DISTINCT p.owner AS account, c.owner AS person, date_trunc('month', created_at_utc)::DATE AS month
  FROM ({DEDUP_FEED_COMMENTS_SQL}) c JOIN feed_posts p USING (post_key) WHERE c.owner <> p.owner
),
f AS (SELECT account, person, min(month) AS cohort FROM a GROUP BY ALL),
n AS (SELECT account, cohort, count(*) AS commenters FROM f GROUP BY ALL),
g AS (
  SELECT *, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM a)) + 1))::INT AS months_later FROM n
),
r AS (
  SELECT account, cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS returned
  FROM f JOIN a USING (account, person) GROUP BY ALL
)
SELECT account, cohort, months_later, commenters, coalesce(returned, 0) AS returned, coalesce(returned, 0) / commenters AS returned_share
FROM g LEFT JOIN r USING (account, cohort, months_later)
"""

MENTION_AUDIENCE_GAIN_SQL = f"""
WITH {MENTIONS_CTE},
c AS MATERIALIZED (SELECT post_key, owner, created_at_utc AS said FROM ({DEDUP_FEED_COMMENTS_SQL}) WHERE owner IS NOT NULL),
m AS (
  SELECT DISTINCT post_key, owner AS account, mention AS mentioned FROM mocc
  WHERE mention IS DISTINCT FROM owner AND mention IN (SELECT owner FROM feed_posts WHERE owner IS NOT NULL)
),
first AS (SELECT post_key, owner AS person, min(said) AS t FROM c GROUP BY ALL),
there AS (SELECT p.owner AS mentioned, c.owner AS person, said FROM c JOIN feed_posts p USING (post_key)),
who AS (
  SELECT m.*, person, t,
         coalesce((SELECT bool_or(said <= t) FROM there x WHERE x.mentioned = m.mentioned AND x.person = first.person), false) AS before,
         coalesce((SELECT bool_or(said > t AND said <= t + INTERVAL 720 HOUR) FROM there x
                   WHERE x.mentioned = m.mentioned AND x.person = first.person), false) AS after
  FROM m JOIN first USING (post_key) WHERE person IS DISTINCT FROM account AND person <> m.mentioned
)
SELECT m.post_key, m.account, m.mentioned, count(person) AS audience,
       count(*) FILTER (person IS NOT NULL AND NOT before) AS fresh, count(*) FILTER (NOT before AND after) AS gained
FROM m LEFT JOIN who ON who.post_key = m.post_key AND who.mentioned = m.mentioned GROUP BY ALL
"""

HASHTAG_LIKE_LIFT_SQL = f"""
WITH {HASHTAGS_CTE},
d AS (
  SELECT post_key, owner, ln(1 + likes) - avg(ln(1 + likes)) OVER (PARTITION BY owner) AS d
  FROM feed_posts WHERE owner IS NOT NULL AND likes IS NOT NULL
)
SELECT hashtag, count(*) AS posts, count(DISTINCT owner) AS accounts, exp(avg(d)) AS lift
FROM (SELECT DISTINCT post_key, hashtag FROM occ) JOIN d USING (post_key) GROUP BY hashtag
"""

POST_ENGAGEMENT_VELOCITY_SQL = f"""
WITH {CURRENT_CTE},
v AS (
  SELECT id, (TRY_CAST(_ts AS BIGINT) - results.date) / 3600 AS hours, results.likes AS likes,
         coalesce(len(list_distinct(list_transform(results.comments, lambda c: c.comment_id))), 0) AS comments
  FROM cur
)
SELECT *, CASE WHEN hours > 0 THEN likes / hours END AS likes_per_hour, CASE WHEN hours > 0 THEN comments / hours END AS comments_per_hour
FROM v
"""
