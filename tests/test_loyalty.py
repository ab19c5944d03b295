"""Replies, returning commenters, mentions and lifts against SQL."""

import datetime as dt

import pytest
from sqlcheck import assert_same_rows, sample_folders

from postlake.plans import loyalty

NOON = dt.datetime(2024, 5, 1, 12)


@pytest.mark.parametrize(
    "job, sql",
    [
        (loyalty.account_reply_times_job, loyalty.ACCOUNT_REPLY_TIMES_SQL),
        (loyalty.commenter_retention_job, loyalty.COMMENTER_RETENTION_SQL),
        (loyalty.mention_audience_gain_job, loyalty.MENTION_AUDIENCE_GAIN_SQL),
        (loyalty.hashtag_like_lift_job, loyalty.HASHTAG_LIKE_LIFT_SQL),
        (loyalty.post_engagement_velocity_job, loyalty.POST_ENGAGEMENT_VELOCITY_SQL),
    ],
)
def test_jobs_match_sql(spark, data_dir, job, sql):
    for folder in sample_folders(data_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_mentions_bring_new_commenters(spark):
    posts = spark.createDataFrame(
        [("m", "ann", "with @bob, @BOB, @ann and @nobody"), ("b1", "bob", None), ("b2", "bob", "@ann"), ("x", None, "@bob")],
        "post_key string, owner string, caption string")
    said = [("m", "new", 1), ("m", "new", 9), ("m", "old", 5), ("m", "late", 1), ("m", "same", 2), ("m", "ann", 1), ("m", "bob", 1),
            ("m", None, 1), ("b1", "new", 30), ("b2", "new", 40), ("b1", "old", 4), ("b2", "old", 6), ("b1", "late", 32), ("b2", "same", 2)]
    comments = spark.createDataFrame(
        [(p, i, i, NOON + dt.timedelta(days=d), who) for i, (p, who, d) in enumerate(said)],
        "post_key string, seq long, id long, created_at_utc timestamp_ntz, owner string")
    rows = {tuple(r) for r in loyalty.mention_audience_gain(posts, comments).collect()}
    assert rows == {("m", "ann", "bob", 4, 2, 1), ("b2", "bob", "ann", 3, 0, 0), ("x", None, "bob", 0, 0, 0)}


def test_months_without_anyone_are_kept(spark):
    posts = spark.createDataFrame([("p", "ann"), ("q", "bob")], "post_key string, owner string")
    said = [("p", "eve", 0), ("p", "eve", 70), ("p", "cy", 1), ("p", "ann", 300), ("q", "cy", 95), ("p", None, 400), ("gone", "cy", 400)]
    comments = spark.createDataFrame(
        [(p, i, i, NOON + dt.timedelta(days=d), who) for i, (p, who, d) in enumerate(said)],
        "post_key string, seq long, id long, created_at_utc timestamp_ntz, owner string")
    found = loyalty.commenter_retention(posts, comments).orderBy("account", "months_later").collect()
    assert [(r.account, r.months_later, r.commenters, r.returned) for r in found] == [
        ("ann", 0, 2, 2), ("ann", 1, 2, 0), ("ann", 2, 2, 1), ("ann", 3, 2, 0), ("bob", 0, 1, 1)]
    assert loyalty.commenter_retention(posts, comments.limit(0)).count() == 0
