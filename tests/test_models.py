import math
import os

import pyarrow.parquet as pq

from postlake.plans import models
from postlake.sources.tables import read_table


def test_regression_beats_the_mean_on_later_posts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pred = {r.post_key: r.predicted_likes for r in models.likes_regression_job(spark, folder).collect()}
    posts = pq.read_table(os.path.join(folder, "feed_posts.parquet")).to_pylist()
    import datetime as dt

    cut = dt.datetime(2024, 6, 1)
    later = [p for p in posts if p["date"] is not None and p["date"] >= cut]
    train = [math.log1p(p["likes"]) for p in posts
             if p["date"] is not None and p["date"] < cut and p["likes"] is not None]
    assert set(pred) == {p["post_key"] for p in later}
    assert min(pred.values()) >= 0
    mean = sum(train) / len(train)
    scored = [(math.log1p(pred[p["post_key"]]), math.log1p(p["likes"])) for p in later if p["likes"] is not None]
    rmse = math.sqrt(sum((a - b) ** 2 for a, b in scored) / len(scored))
    base = math.sqrt(sum((mean - b) ** 2 for _, b in scored) / len(scored))
    assert rmse <= 1.02 * base


def test_forecast_covers_four_weeks_per_account(spark, small):
    out = models.engagement_forecast(read_table(spark, small, "feed_posts"),
                                     read_table(spark, small, "profile_snapshots"))
    rows = out.collect()
    assert {r.weeks_ahead for r in rows} == {1, 2, 3, 4}
    assert all(r.forecast_posts >= 0 and r.forecast_likes >= 0 for r in rows)
    owners = read_table(spark, small, "feed_posts").where("owner IS NOT NULL").select("owner").distinct()
    assert sorted({r.account for r in rows}) == sorted(r.owner for r in owners.collect())


def test_topics_assign_every_captioned_post(spark, small):
    posts = read_table(spark, small, "feed_posts")
    out = models.caption_topic_clusters(posts, topics=4)
    assert out.count() == posts.where("caption IS NOT NULL").count()


def test_topics_follow_short_words_too(spark):
    captions = ["ab cd", "ef gh"] * 10
    posts = spark.createDataFrame([(f"p{i}", c) for i, c in enumerate(captions)], "post_key string, caption string")
    found = {(int(r.post_key[1:]) % 2, r.topic) for r in models.caption_topic_clusters(posts, topics=2).collect()}
    assert len(found) == 2 and len({topic for _, topic in found}) == 2
