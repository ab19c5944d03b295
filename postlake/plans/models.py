"""Learned and statistical models over the post feed, trained with Spark ML.

Feature extraction is plain column expressions; training and scoring are
distributed Spark ML estimators, so nothing is collected to the driver except
the fitted model's parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, OneHotEncoder, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.media import feed_media
from postlake.functions.text import WORD_PATTERN, caption_hashtags, caption_mentions
from postlake.plans.context import inputs
from postlake.plans.profiles import latest_profiles
from postlake.session import checkpoint_root

PUBLISH_CUTOFF = dt.datetime(2024, 6, 1)


def post_features(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Features known when a post is published: the owner's followers, media
    type, caption length, hashtag and mention counts, weekday and hour."""
    followers = profiles.select(F.col("username").alias("owner"), "followers")
    media = feed_media("url", "video_url")
    return posts.join(followers, "owner", "left").select(
        "post_key",
        "date",
        "likes",
        F.log1p(F.coalesce(F.col("followers").cast("double"), F.lit(0.0))).alias("log_followers"),
        F.col("followers").isNull().cast("double").alias("followers_unknown"),
        F.when(media == "video", 1.0).otherwise(0.0).alias("is_video"),
        F.when(media == "photo", 1.0).otherwise(0.0).alias("is_photo"),
        F.coalesce(F.length("caption"), F.lit(0)).cast("double").alias("caption_length"),
        F.size(caption_hashtags("caption")).cast("double").alias("hashtags"),
        F.size(caption_mentions("caption")).cast("double").alias("mentions"),
        F.weekday("date").cast("double").alias("weekday"),
        F.hour("date").cast("double").alias("hour"),
    )


FEATURES = [
    "log_followers", "followers_unknown", "is_video", "is_photo", "caption_length",
    "hashtags", "mentions", "weekday_vec", "hour_vec",
]


def likes_regression(posts: DataFrame, profiles: DataFrame, cutoff=PUBLISH_CUTOFF) -> DataFrame:
    """Predicted likes for posts published on or after ``cutoff``.

    A ridge regression on ``ln(1 + likes)``, trained on the posts before
    ``cutoff`` with known likes.  The penalty is the one of four that
    does best on a quarter of the training posts, held out: when the features carry little signal the strongest
    penalty wins and predictions shrink toward the mean, so the model never
    does much worse than the mean; when they do carry signal it is kept.
    Predictions are ``exp(y) - 1`` clipped at zero.
    """
    feats = post_features(posts, profiles)
    before = F.col("date") < F.lit(cutoff)
    # The training rows are scanned once for each penalty:
    # derive the features once and checkpoint them.
    checkpoint_root(posts.sparkSession)
    train = feats.where(before & F.col("likes").isNotNull()).withColumn(
        "label", F.log1p(F.col("likes").cast("double"))
    ).checkpoint()
    score = feats.where(F.col("date") >= F.lit(cutoff))
    ridge = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["weekday", "hour"], outputCols=["weekday_vec", "hour_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        ridge,
    ])
    grid = ParamGridBuilder().addGrid(
        ridge.regParam, [0.0, 0.1, 10.0, 1000.0]
    ).build()
    search = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=grid, trainRatio=0.75, seed=11, parallelism=4,
        evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"),
    )
    model = search.fit(train).bestModel
    return model.transform(score).select(
        "post_key", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_likes")
    )


def likes_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted likes of the posts published from June 2024 on."""
    run = inputs(spark, folder)
    return likes_regression(run.table("feed_posts"), run.table("profiles"))


def caption_topic_clusters(
    posts: DataFrame, topics: int = 8, top_terms: int = 5, seed: int = 5, slots: int = 1 << 16
) -> DataFrame:
    """Topics learned from caption words and hashtags (TF-IDF + k-means on
    unit-length vectors, i.e. cosine similarity).

    Every word and hashtag counts, rare and short ones too.  Terms are hashed to
    ``slots`` numbers, which bounds the size of a topic's centre; terms that share
    a slot count as one.  Returns one row per post with a caption: ``post_key, topic`` and the
    topic's most frequent hashtags as ``topic_terms``.
    """
    tokens = F.concat(
        F.regexp_extract_all(F.lower("caption"), F.lit(WORD_PATTERN), 1),
        F.transform(caption_hashtags("caption"), lambda h: F.concat(F.lit("#"), h)),
    )
    docs = posts.where(F.col("caption").isNotNull()).select("post_key", tokens.alias("tokens"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=slots),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(featuresCol="features", predictionCol="topic", k=topics, seed=seed,
               maxIter=30),
    ])
    assigned = pipeline.fit(docs).transform(docs).select("post_key", "topic", "tokens")
    tags = (
        assigned.select("topic", F.explode("tokens").alias("term"))
        .where(F.col("term").startswith("#"))
        .groupBy("topic", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    leaders = (
        tags.withColumn("r", F.row_number().over(
            Window.partitionBy("topic").orderBy(F.col("n").desc(), "term")))
        .where(F.col("r") <= top_terms)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("r", "term"))).alias("t"))
        .select("topic", F.transform("t", lambda x: x["term"]).alias("topic_terms"))
    )
    return assigned.join(leaders, "topic", "left").select(
        "post_key", F.col("topic").cast("int").alias("topic"), "topic_terms"
    )


def caption_topic_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts grouped into topics learned from caption words and hashtags."""
    return caption_topic_clusters(inputs(spark, folder).table("feed_posts"))


def engagement_forecast(
    posts: DataFrame, snapshots: DataFrame, history_weeks: int = 12, horizon: int = 4
) -> DataFrame:
    """Per account, a linear-trend forecast of weekly posts and likes.

    The trend is the least-squares line over the last ``history_weeks`` weeks
    before the feed's latest week, weeks without posts counting as zero.  The
    sums that define it are aggregates over observed weeks only (the zero weeks
    add nothing to them), so no calendar of empty weeks is built.  Forecasts
    are clipped at zero; the account's latest follower count is attached.  An
    account without posts in those weeks has a trend of zero.
    """
    owned = posts.where(F.col("owner").isNotNull())
    weekly = owned.groupBy("owner", F.to_date(F.date_trunc("week", "date")).alias("week")).agg(
        F.count(F.lit(1)).cast("double").alias("posts"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("double").alias("likes"),
    )
    # The anchor week is one scalar of the whole feed.
    last_week = weekly.agg(F.max("week")).first()[0]
    if last_week is None:
        last_week = dt.date(1970, 1, 1)
    weekly = weekly.withColumn("last_week", F.lit(last_week))
    n = float(history_weeks)
    sx = sum(range(history_weeks))
    sxx = sum(i * i for i in range(history_weeks))
    x = (F.lit(history_weeks - 1) - F.datediff("last_week", "week") / 7).cast("double")
    recent = F.datediff("last_week", "week") < history_weeks * 7

    def total(value):
        return F.sum(F.when(recent, value).otherwise(F.lit(0.0)))

    sums = weekly.groupBy("owner", "last_week").agg(
        total(F.col("posts")).alias("sy_p"), total(x * F.col("posts")).alias("sxy_p"),
        total(F.col("likes")).alias("sy_l"), total(x * F.col("likes")).alias("sxy_l"),
    )
    denom = n * sxx - sx * sx

    def slope(sy, sxy):
        return (F.lit(n) * F.col(sxy) - F.lit(float(sx)) * F.col(sy)) / F.lit(float(denom))

    fitted = sums.select(
        "owner", "last_week",
        slope("sy_p", "sxy_p").alias("b_p"), slope("sy_l", "sxy_l").alias("b_l"),
        "sy_p", "sy_l",
    ).select(
        "owner", "last_week", "b_p", "b_l",
        ((F.col("sy_p") - F.col("b_p") * sx) / n).alias("a_p"),
        ((F.col("sy_l") - F.col("b_l") * sx) / n).alias("a_l"),
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    xf = F.lit(history_weeks - 1) + F.col("h")
    current = latest_profiles(snapshots).select(F.col("username").alias("owner"), "followers")
    return ahead.join(current, "owner", "left").select(
        F.col("owner").alias("account"),
        F.date_add("last_week", F.col("h") * 7).alias("week"),
        F.col("h").cast("int").alias("weeks_ahead"),
        F.greatest(F.col("a_p") + F.col("b_p") * xf, F.lit(0.0)).alias("forecast_posts"),
        F.greatest(F.col("a_l") + F.col("b_l") * xf, F.lit(0.0)).alias("forecast_likes"),
        F.col("followers").alias("latest_followers"),
    )


def engagement_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's weekly likes and posts forecast for the next four weeks."""
    run = inputs(spark, folder)
    return engagement_forecast(run.table("feed_posts"), run.table("profile_snapshots"))
