"""Account and hashtag graphs: communities, clusters and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.graph import component_sizes, connected_components, pagerank
from postlake.plans.captions import hashtag_occurrences, mention_counts
from postlake.plans.context import inputs
from postlake.plans.engagement import dedup_feed_comments
from postlake.session import checkpoint_root


def commenter_components(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Communities of accounts linked by commenting on each other's posts."""
    cur = dedup_feed_comments(comments, ["owner"]).where(F.col("owner").isNotNull())
    owners = posts.where(F.col("owner").isNotNull()).select(
        "post_key", F.col("owner").alias("account")
    )
    # The edge list feeds both the edges and the node list: build it once.
    checkpoint_root(posts.sparkSession)
    links = (
        cur.select("post_key", F.col("owner").alias("commenter"))
        .join(owners, "post_key")
        .select(F.col("commenter").alias("src"), F.col("account").alias("dst"))
        .distinct()
        .checkpoint()
    )
    nodes = links.select(F.col("src").alias("node")).unionByName(
        links.select(F.col("dst").alias("node"))
    )
    labels = component_sizes(connected_components(links, nodes))
    return labels.select(F.col("node").alias("account"), "component", "size")


def commenter_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of accounts connected by commenting on each other's posts."""
    run = inputs(spark, folder)
    return commenter_components(run.table("feed_posts"), run.table("feed_comments"))


def hashtag_components(posts: DataFrame) -> DataFrame:
    """Clusters of hashtags connected by appearing together in posts.

    Each post links its tags in a star to its smallest tag, which connects the
    same tags as every pair would, with one edge per tag instead of a square
    number of pairs.
    """
    checkpoint_root(posts.sparkSession)
    occ = hashtag_occurrences(posts).select("post_key", "hashtag").distinct().checkpoint()
    hub = occ.groupBy("post_key").agg(F.min("hashtag").alias("hub"))
    links = occ.join(hub, "post_key").select(
        F.col("hashtag").alias("src"), F.col("hub").alias("dst")
    )
    nodes = occ.select(F.col("hashtag").alias("node"))
    labels = component_sizes(connected_components(links, nodes))
    return labels.select(F.col("node").alias("hashtag"), "component", "size")


def hashtag_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag clusters connected by co-occurrence in posts."""
    return hashtag_components(inputs(spark, folder).table("feed_posts"))


def mention_pagerank(posts: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of the mention graph without self-mentions,
    edges weighted by occurrences."""
    edges = (
        mention_counts(posts)
        .where(F.col("source") != F.col("target"))
        .select(
            F.col("source").alias("src"),
            F.col("target").alias("dst"),
            F.col("occurrences").cast("double").alias("weight"),
        )
    )
    return pagerank(edges).select(F.col("node").alias("account"), "rank")


def mention_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by influence in the mention graph."""
    return mention_pagerank(inputs(spark, folder).table("feed_posts"))
