"""Reply threads, audience overlap and daily metrics against SQL and hand-made rows."""

import datetime as dt

import pytest
from sqlcheck import assert_same_rows, sample_folders

from postlake.plans import audiences
from postlake.schemas import FEED_COMMENTS

NOON = dt.datetime(2024, 5, 1, 12)


@pytest.mark.parametrize(
    "job, sql",
    [
        (audiences.comment_threads_job, audiences.COMMENT_THREADS_SQL),
        (audiences.audience_overlap_job, audiences.AUDIENCE_OVERLAP_SQL),
        (audiences.account_daily_metrics_job, audiences.ACCOUNT_DAILY_METRICS_SQL),
    ],
)
def test_jobs_match_sql(spark, data_dir, job, sql):
    for folder in sample_folders(data_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def comments(spark, rows):
    """Rows of (post, id, minutes, text, owner) as comment observations."""
    names = ["post_key", "seq", "id", "text", "created_at_utc", "owner", "likes_count"]
    made = [(p, i, i, text, NOON + dt.timedelta(minutes=m), owner, 0) for p, i, m, text, owner in rows]
    return spark.createDataFrame(made, "post_key string, seq long, id long, text string, created_at_utc timestamp_ntz, owner string, likes_count long"
                                 ).select(*[f.name for f in FEED_COMMENTS if f.name in names])


def test_long_reply_chains_reach_their_root(spark):
    # Two people answer each other 1,500 times over a month, half an hour apart.
    chain = [("p", i, 30 * i, f" @{'Ann' if i % 2 else 'bob'} hi" if i else "first", "bob" if i % 2 else "ann") for i in range(1500)]
    others = [("p", 9001, -5, "@ann too early", "cy"), ("p", 9002, 10, "@cy me?", "cy"), ("q", 1, 99, "@ann other post", "bob"),
              ("p", 9003, 11, None, None), ("p", 9004, 10**6, "x @ann late", "cy"), ("p", 9005, 10**6, "@ann.b who", "cy")]
    rows = {(r["post_key"], r["id"]): tuple(r)[2:] for r in audiences.comment_threads(comments(spark, chain + others)).collect()}
    assert all(rows["p", i] == (i - 1 if i else None, 0, i, int(i < 1499)) for i in range(1500))
    assert rows["p", 9002] == (9001, 9001, 1, 0) and rows["p", 9001] == (None, 9001, 0, 1)
    assert all(rows[k] == (None, k[1], 0, 0) for k in [("q", 1), ("p", 9003), ("p", 9004), ("p", 9005)])


def test_one_person_under_all_posts_is_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(audiences, "BLOCK", 4)
    names = [f"a{i:02d}" for i in range(30)]
    posts = spark.createDataFrame([(n, n) for n in names], "post_key string, owner string")
    said = [(n, i, i, "x", "everyone") for i, n in enumerate(names)] + [("a00", 90, 1, "x", "a"), ("a01", 91, 1, "x", "a"), ("a02", 92, 1, "x", "a02")]
    rows = [tuple(r) for r in audiences.audience_overlap(posts, comments(spark, said), 1).collect()]
    assert {r for r in rows if r[0] in ("a00", "a01")} == {("a00", "a01", 2, 1.0, 1), ("a01", "a00", 2, 1.0, 1)}
    # All others have the same single commenter, and ties stay.
    assert sum(r[0] == "a02" for r in rows) == 27 and len(rows) == 2 + 28 * 27
