"""Caption analytics over the scraped post feed: hashtags, mentions, duplicates.

Hashtags and mentions are extracted from each caption by JVM regular
expressions (see ``postlake.functions.text``); a post's tags come from its own
row, so per-post work (positions, distinct sets, co-occurring pairs) needs no
shuffle at all.  Only the final counts shuffle, after map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import caption_hashtags, caption_mentions, normalize_caption
from postlake.operators.ranking import top_with_ties
from postlake.plans.context import inputs


def hashtag_occurrences(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag occurrence: ``post_key, pos, hashtag`` plus ``keep``."""
    return posts.select(
        "post_key", *keep, F.posexplode(caption_hashtags("caption")).alias("pos", "hashtag")
    ).select("post_key", F.col("pos").cast("int").alias("pos"), "hashtag", *keep)


def mention_occurrences(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per mention occurrence: ``post_key, pos, mention`` plus ``keep``."""
    return posts.select(
        "post_key", *keep, F.posexplode(caption_mentions("caption")).alias("pos", "mention")
    ).select("post_key", F.col("pos").cast("int").alias("pos"), "mention", *keep)


def caption_hashtags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag written in post captions, in order, one row per occurrence."""
    return hashtag_occurrences(inputs(spark, folder).table("feed_posts"))


def caption_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every account mentioned in post captions, in order, e-mail addresses ignored."""
    return mention_occurrences(inputs(spark, folder).table("feed_posts"))


def hashtag_post_reach(posts: DataFrame) -> DataFrame:
    """Per hashtag: occurrences, distinct posts, distinct owners and the likes of
    its distinct posts (each post once)."""
    per_post = (
        hashtag_occurrences(posts, "owner", "likes")
        .groupBy("hashtag", "post_key")
        .agg(
            F.count(F.lit(1)).alias("occ"),
            F.first("owner").alias("owner"),
            F.first("likes").alias("likes"),
        )
    )
    return per_post.groupBy("hashtag").agg(
        F.sum("occ").alias("occurrences"),
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("owner").alias("accounts"),
        F.sum("likes").alias("total_likes"),
    )


def hashtag_post_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each hashtag's reach: posts, accounts and likes behind it."""
    return hashtag_post_reach(inputs(spark, folder).table("feed_posts"))


def hashtag_monthly_rank(posts: DataFrame, top: int = 10) -> DataFrame:
    """Per calendar month, hashtags ranked by distinct posts; top ``top`` with ties."""
    monthly = (
        hashtag_occurrences(posts.where(F.col("date").isNotNull()), "date")
        .select(F.date_format("date", "yyyy-MM").alias("month"), "hashtag", "post_key")
        .groupBy("month", "hashtag")
        .agg(F.count_distinct("post_key").alias("posts"))
    )
    return top_with_ties(monthly, ["month"], "posts", top).select(
        "month", "hashtag", "posts", "rank"
    )


def hashtag_monthly_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hashtags of each month by posts using them, ties kept."""
    return hashtag_monthly_rank(inputs(spark, folder).table("feed_posts"))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Posts per unordered pair of distinct hashtags used together.

    Each post's pairs are generated from its own distinct tag set with array
    lambdas (no self-join), then counted with a partial aggregate.  The tag
    set is a column of its own, so the lambdas read it instead of extracting
    the tags again for every element.
    """
    tags = F.col("_tags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a: F.transform(
                F.filter(tags, lambda b: b > a), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return (
        posts.select(F.array_distinct(caption_hashtags("caption")).alias("_tags"))
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def hashtag_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many posts use each pair of hashtags together."""
    return hashtag_pairs(inputs(spark, folder).table("feed_posts"))


def mention_counts(posts: DataFrame) -> DataFrame:
    """Who mentions whom: per (owner, mentioned account) the distinct posts and occurrences."""
    return (
        mention_occurrences(posts.where(F.col("owner").isNotNull()), "owner")
        .groupBy(F.col("owner").alias("source"), F.col("mention").alias("target"))
        .agg(
            F.count_distinct("post_key").alias("posts"),
            F.count(F.lit(1)).alias("occurrences"),
        )
    )


def mention_edges(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """``mention_counts`` with whether the target is a known profile."""
    edges = mention_counts(posts)
    known = profiles.select(F.col("username").alias("target"), F.lit(True).alias("known"))
    return edges.join(known, "target", "left").select(
        "source", "target", "posts", "occurrences",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def mention_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """The who-mentions-whom account graph from captions."""
    run = inputs(spark, folder)
    return mention_edges(run.table("feed_posts"), run.table("profiles"))


def hashtag_trends_weekly(posts: DataFrame) -> DataFrame:
    """Weekly distinct posts per hashtag and the change from the week before.

    The previous week is matched by date (an equi-join on ``week - 7 days``),
    not by the previous row, so a gap week counts as zero.
    """
    weekly = (
        hashtag_occurrences(posts.where(F.col("date").isNotNull()), "date")
        .select(F.to_date(F.date_trunc("week", "date")).alias("week"), "hashtag", "post_key")
        .groupBy("week", "hashtag")
        .agg(F.count_distinct("post_key").alias("posts"))
    )
    prev = weekly.select(
        F.date_add("week", 7).alias("week"), "hashtag", F.col("posts").alias("prev_posts")
    )
    return weekly.join(prev, ["week", "hashtag"], "left").select(
        "week", "hashtag", "posts",
        F.coalesce("prev_posts", F.lit(0)).cast("long").alias("prev_posts"),
        (F.col("posts") - F.coalesce("prev_posts", F.lit(0))).alias("change"),
    )


def hashtag_trends_weekly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each hashtag's weekly post count and its change from the previous week."""
    return hashtag_trends_weekly(inputs(spark, folder).table("feed_posts"))


def account_hashtag_rollup(posts: DataFrame) -> DataFrame:
    """Distinct posts per (account, hashtag), per account and overall, in one
    result via ``rollup``."""
    occ = hashtag_occurrences(posts.where(F.col("owner").isNotNull()), "owner")
    rolled = occ.rollup("owner", "hashtag").agg(
        F.count_distinct("post_key").alias("posts"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "account_hashtag")
        .when(F.col("_g") == 1, "account")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "owner", "hashtag", "posts")


def account_hashtag_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per account and hashtag with account subtotals and a grand total."""
    return account_hashtag_rollup(inputs(spark, folder).table("feed_posts"))


def caption_exact_duplicates(posts: DataFrame) -> DataFrame:
    """Posts whose normalized captions are equal, with the group's first key and size.

    Groups are summarised with an aggregate and joined back on the normalized
    caption; a template shared by many posts is one aggregate row, and adaptive
    execution splits its side of the join if it is skewed.
    """
    norm = posts.select("post_key", normalize_caption("caption").alias("norm")).where(
        F.col("norm").isNotNull()
    )
    groups = (
        norm.groupBy("norm")
        .agg(F.min("post_key").alias("group_first"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return norm.join(groups, "norm").select("post_key", "group_first", "group_size")


def caption_exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts sharing the same caption after normalization."""
    return caption_exact_duplicates(inputs(spark, folder).table("feed_posts"))


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
HASHTAGS_CTE = r"""
occ AS (
  SELECT post_key, owner, likes, date,
         unnest(range(len(hs))) AS pos, unnest(hs) AS hashtag
  FROM (SELECT *, regexp_extract_all(lower(caption), '#([\p{L}\p{N}_]+)', 1) AS hs
        FROM feed_posts WHERE caption IS NOT NULL))
"""

MENTIONS_CTE = r"""
mocc AS (
  SELECT post_key, owner, unnest(range(len(ms))) AS pos, unnest(ms) AS mention
  FROM (SELECT *, regexp_extract_all(lower(caption),
               '(?:^|[^\p{L}\p{N}_])@([a-z0-9_]+(?:\.[a-z0-9_]+)*)', 1) AS ms
        FROM feed_posts WHERE caption IS NOT NULL))
"""

CAPTION_HASHTAGS_SQL = f"""
WITH {HASHTAGS_CTE}
SELECT post_key, CAST(pos AS INTEGER) AS pos, hashtag FROM occ
"""

CAPTION_MENTIONS_SQL = f"""
WITH {MENTIONS_CTE}
SELECT post_key, CAST(pos AS INTEGER) AS pos, mention FROM mocc
"""

HASHTAG_POST_REACH_SQL = f"""
WITH {HASHTAGS_CTE},
per_post AS (SELECT hashtag, post_key, count(*) AS occ, any_value(owner) AS owner,
                    any_value(likes) AS likes FROM occ GROUP BY hashtag, post_key)
SELECT hashtag, sum(occ)::BIGINT AS occurrences, count(*) AS posts,
       count(DISTINCT owner) AS accounts, sum(likes)::BIGINT AS total_likes
FROM per_post GROUP BY hashtag
"""

HASHTAG_MONTHLY_RANK_SQL = f"""
WITH {HASHTAGS_CTE},
m AS (SELECT strftime(date, '%Y-%m') AS month, hashtag, count(DISTINCT post_key) AS posts
      FROM occ WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY posts DESC) AS INTEGER) AS rank FROM m)
SELECT month, hashtag, posts, rank FROM r WHERE rank <= 10
"""

HASHTAG_PAIRS_SQL = f"""
WITH {HASHTAGS_CTE},
d AS (SELECT DISTINCT post_key, hashtag FROM occ)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM d a JOIN d b ON a.post_key = b.post_key AND a.hashtag < b.hashtag
GROUP BY 1, 2
"""

MENTION_EDGES_SQL = f"""
WITH {MENTIONS_CTE}
SELECT owner AS source, mention AS target, count(DISTINCT post_key) AS posts,
       count(*) AS occurrences,
       mention IN (SELECT username FROM profiles WHERE username IS NOT NULL) AS known
FROM mocc WHERE owner IS NOT NULL GROUP BY owner, mention
"""

HASHTAG_TRENDS_WEEKLY_SQL = f"""
WITH {HASHTAGS_CTE},
w AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, hashtag,
             count(DISTINCT post_key) AS posts
      FROM occ WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT w.week, w.hashtag, w.posts, coalesce(p.posts, 0) AS prev_posts,
       w.posts - coalesce(p.posts, 0) AS change
FROM w LEFT JOIN w p ON p.hashtag = w.hashtag AND p.week = w.week - INTERVAL 7 DAY
"""

ACCOUNT_HASHTAG_ROLLUP_SQL = f"""
WITH {HASHTAGS_CTE},
o AS (SELECT * FROM occ WHERE owner IS NOT NULL)
SELECT 'account_hashtag' AS level, owner, hashtag, count(DISTINCT post_key) AS posts
FROM o GROUP BY owner, hashtag
UNION ALL
SELECT 'account', owner, NULL, count(DISTINCT post_key) FROM o GROUP BY owner
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT post_key) FROM o HAVING count(*) > 0
"""

CAPTION_EXACT_DUPLICATES_SQL = r"""
WITH n AS (SELECT post_key,
                  nullif(trim(regexp_replace(lower(nfc_normalize(caption)), '\s+', ' ', 'g')), '') AS norm
           FROM feed_posts WHERE caption IS NOT NULL),
g AS (SELECT norm, min(post_key) AS group_first, count(*) AS group_size
      FROM n WHERE norm IS NOT NULL GROUP BY norm HAVING count(*) >= 2)
SELECT n.post_key, g.group_first, g.group_size FROM n JOIN g USING (norm)
"""


def hashtag_pair_lift(posts: DataFrame, min_posts: int = 1) -> DataFrame:
    """How much more often two hashtags appear together than independence
    predicts: lift = posts(a, b) * N / (posts(a) * posts(b)), N = posts with
    any hashtag.  A caller who finds the lift of rare pairs too noisy can raise
    ``min_posts``; by default every pair is returned."""
    tags = F.array_distinct(caption_hashtags("caption"))
    tagged = posts.select("post_key", tags.alias("tags")).where(F.size("tags") > 0)
    per_tag = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = tagged.count()
    pairs = hashtag_pairs(posts).where(F.col("posts") >= min_posts)
    a = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("posts_a"))
    b = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("posts_b"))
    return pairs.join(a, "tag_a").join(b, "tag_b").select(
        "tag_a", "tag_b", "posts", "posts_a", "posts_b",
        (F.col("posts") * F.lit(float(total)) / (F.col("posts_a") * F.col("posts_b"))).alias("lift"),
    )


def hashtag_pair_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag pairs used together more often than chance, for tag suggestions."""
    return hashtag_pair_lift(inputs(spark, folder).table("feed_posts"))


def mutual_mentions(posts: DataFrame) -> DataFrame:
    """Pairs of accounts that mention each other in captions, with the posts
    each way (account_a < account_b)."""
    edges = mention_counts(posts).where(F.col("source") != F.col("target"))
    fwd = edges.select(F.col("source").alias("account_a"), F.col("target").alias("account_b"),
                       F.col("posts").alias("posts_a_to_b"))
    back = edges.select(F.col("target").alias("account_a"), F.col("source").alias("account_b"),
                        F.col("posts").alias("posts_b_to_a"))
    return fwd.join(back, ["account_a", "account_b"]).where(F.col("account_a") < F.col("account_b"))


def mutual_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that mention each other."""
    return mutual_mentions(inputs(spark, folder).table("feed_posts"))


HASHTAG_PAIR_LIFT_SQL = f"""
WITH {HASHTAGS_CTE},
d AS (SELECT DISTINCT post_key, hashtag FROM occ),
n AS (SELECT count(DISTINCT post_key) AS total FROM d),
t AS (SELECT hashtag, count(*) AS c FROM d GROUP BY hashtag),
p AS (SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
      FROM d a JOIN d b ON a.post_key = b.post_key AND a.hashtag < b.hashtag GROUP BY 1, 2)
SELECT p.tag_a, p.tag_b, p.posts, ta.c AS posts_a, tb.c AS posts_b,
       p.posts * n.total::DOUBLE / (ta.c * tb.c) AS lift
FROM p JOIN t ta ON ta.hashtag = p.tag_a JOIN t tb ON tb.hashtag = p.tag_b, n
"""

MUTUAL_MENTIONS_SQL = f"""
WITH {MENTIONS_CTE},
e AS (SELECT owner AS source, mention AS target, count(DISTINCT post_key) AS posts
      FROM mocc WHERE owner IS NOT NULL AND owner <> mention GROUP BY 1, 2)
SELECT f.source AS account_a, f.target AS account_b, f.posts AS posts_a_to_b, b.posts AS posts_b_to_a
FROM e f JOIN e b ON b.source = f.target AND b.target = f.source
WHERE f.source < f.target
"""
