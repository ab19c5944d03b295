"""Full-text search over posts: an index built once, and ranked searches on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.operators.ranking import top_with_ties
from postlake.plans.context import start
from postlake.plans.engagement import dedup_feed_comments
from postlake.sinks.layers import stored_copy
from postlake.versions import read_version, replace_rows

SEARCHES = ("café time", "Where is this?", "contact")


def build_search_index(
    posts: DataFrame, comments: DataFrame, path: str, saturation: float = 1.2, length_share: float = 0.75
) -> None:
    """Store what each word of a post's caption and comments is worth in a search (BM25).

    The index has a row ``word, post_key, weight`` for each post and different word.
    It is sorted by word, so a search reads only the parts of the files that hold its
    words, and replaces an older index at ``path`` at once.  ``saturation`` limits what
    repeats of a word add, and ``length_share`` is how far long posts are marked down.
    """
    texts = posts.select("post_key", F.col("caption").alias("text")).unionByName(
        dedup_feed_comments(comments, ["text"]).join(posts.select("post_key"), "post_key", "left_semi").select("post_key", "text")
    )
    counts = (
        texts.where("text is not null")
        .select("post_key", F.explode(words("text")).alias("word"))
        .groupBy("post_key", "word")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    # The length of its post stands beside each word, so that all words aren't shuffled again for a join.
    length = F.sum("times").over(Window.partitionBy("post_key"))
    counts = stored_copy(counts.withColumn("length", length), "word-counts")
    number = posts.count()
    mean_length = (counts.agg(F.sum("times")).first()[0] or 0) / max(number, 1)
    # Words of a single post, often most of a vocabulary, are left out, so that this stays small for longer.
    spread = stored_copy(counts.groupBy("word").agg(F.count(F.lit(1)).alias("posts")).where("posts > 1"), "word-spread")
    found_in = F.coalesce("posts", F.lit(1))
    rarity = F.log1p((number - found_in + 0.5) / (found_in + 0.5))
    damping = saturation * (1 - length_share + length_share * F.col("length") / mean_length) if mean_length else F.lit(1.0)
    weight = rarity * (saturation + 1) * F.col("times") / (F.col("times") + damping)
    index = (
        counts.where("post_key is not null")
        .join(spread, "word", "left")
        .repartitionByRange("word", "post_key")
        .select("word", "post_key", weight.alias("weight"))  # after the shuffle, where counts take less room
    )
    replace_rows(index.sortWithinPartitions("word", "post_key"), path)


def search_posts(spark: SparkSession, path: str, searches: tuple[str, ...], k: int = 10) -> DataFrame:
    """The ``k`` best posts for each of ``searches`` in the index at ``path``, ties kept.

    Posts match that have at least one of a search's words; case and Unicode form don't
    matter, and a repeated word counts once.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = [tuple(r) for r in asked.select("search", F.explode(F.array_distinct(words("search")))).collect()]
    postings = read_version(spark, path).where(F.col("word").isin(sorted({word for _, word in wanted})))
    pairs = spark.createDataFrame(wanted, "search string, word string")
    found = (
        postings.join(F.broadcast(pairs), "word")  # as many rows as the searches have words
        .groupBy("search", "post_key")
        .agg(F.round(F.sum("weight"), 6).alias("score"))
    )
    return top_with_ties(found, ["search"], "score", k)


def search_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index all posts with their comments, and run three searches."""
    run = start(spark, folder)
    path = f"{run.root}/search/words"
    build_search_index(run.table("feed_posts"), run.table("feed_comments"), path)
    return search_posts(spark, path, SEARCHES)
