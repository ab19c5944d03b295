import datetime as dt

import pytest

from postlake.plans import bronze, captions, engagement, profiles
from postlake.schemas import FEED_COMMENTS, FEED_POSTS, PROFILE_SNAPSHOTS
from postlake.sources.tables import read_table

from sqlcheck import assert_same_rows, sample_folders

CASES = [
    (captions.caption_hashtags_job, captions.CAPTION_HASHTAGS_SQL),
    (captions.caption_mentions_job, captions.CAPTION_MENTIONS_SQL),
    (captions.hashtag_post_reach_job, captions.HASHTAG_POST_REACH_SQL),
    (captions.hashtag_monthly_rank_job, captions.HASHTAG_MONTHLY_RANK_SQL),
    (captions.hashtag_pairs_job, captions.HASHTAG_PAIRS_SQL),
    (captions.mention_edges_job, captions.MENTION_EDGES_SQL),
    (captions.hashtag_trends_weekly_job, captions.HASHTAG_TRENDS_WEEKLY_SQL),
    (captions.account_hashtag_rollup_job, captions.ACCOUNT_HASHTAG_ROLLUP_SQL),
    (captions.caption_exact_duplicates_job, captions.CAPTION_EXACT_DUPLICATES_SQL),
    (engagement.dedup_feed_comments_job, engagement.DEDUP_FEED_COMMENTS_SQL),
    (engagement.reported_vs_stored_comments_job, engagement.REPORTED_VS_STORED_COMMENTS_SQL),
    (engagement.top_posts_per_account_job, engagement.TOP_POSTS_PER_ACCOUNT_SQL),
    (engagement.account_engagement_job, engagement.ACCOUNT_ENGAGEMENT_SQL),
    (engagement.engagement_rate_job, engagement.ENGAGEMENT_RATE_SQL),
    (engagement.weekly_hour_activity_job, engagement.WEEKLY_HOUR_ACTIVITY_SQL),
    (engagement.first_comment_latency_job, engagement.FIRST_COMMENT_LATENCY_SQL),
    (engagement.comment_sessions_job, engagement.COMMENT_SESSIONS_SQL),
    (engagement.top_commenters_job, engagement.TOP_COMMENTERS_SQL),
    (engagement.cross_account_commenters_job, engagement.CROSS_ACCOUNT_COMMENTERS_SQL),
    (engagement.comment_daily_growth_job, engagement.COMMENT_DAILY_GROWTH_SQL),
    (engagement.commenter_reach_job, engagement.COMMENTER_REACH_SQL),
    (engagement.comment_mentions_job, engagement.COMMENT_MENTIONS_SQL),
    (engagement.emoji_counts_job, engagement.EMOJI_COUNTS_SQL),
    (engagement.account_activity_gaps_job, engagement.ACCOUNT_ACTIVITY_GAPS_SQL),
    (engagement.like_percentiles_exact_job, engagement.LIKE_PERCENTILES_EXACT_SQL),
    (engagement.like_outliers_job, engagement.LIKE_OUTLIERS_SQL),
    (profiles.latest_profiles_job, profiles.LATEST_PROFILES_SQL),
    (profiles.follower_growth_job, profiles.FOLLOWER_GROWTH_SQL),
    (profiles.follower_change_vs_posting_job, profiles.FOLLOWER_CHANGE_VS_POSTING_SQL),
    (profiles.profile_history_job, profiles.PROFILE_HISTORY_SQL),
    (bronze.media_by_type_job, bronze.MEDIA_BY_TYPE_SQL),
    (bronze.bronze_quality_report_job, bronze.BRONZE_QUALITY_REPORT_SQL),
    (bronze.silver_posts_current_job, bronze.SILVER_POSTS_CURRENT_SQL),
    (bronze.like_growth_job, bronze.LIKE_GROWTH_SQL),
    (captions.hashtag_pair_lift_job, captions.HASHTAG_PAIR_LIFT_SQL),
    (captions.mutual_mentions_job, captions.MUTUAL_MENTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    for folder in sample_folders(data_dir):
        assert_same_rows(job(spark, folder), folder, sql)


T = dt.datetime


def feed_comments(spark, rows):
    return spark.createDataFrame(rows, FEED_COMMENTS)


def test_dedup_keeps_first_position_and_last_values(spark):
    rows = [
        ("p", 1, 10, "first", T(2024, 1, 1), "u", 1),
        ("p", 5, 10, "edited", T(2024, 1, 1), "u", 7),
        ("p", 5, 10, "edited", T(2024, 1, 1), "u", 7),
        ("p", 2, 11, None, T(2024, 1, 1), None, 0),
        ("q", 3, 10, "other post", T(2024, 1, 2), "v", 0),
    ]
    out = {(r.post_key, r.id): r for r in engagement.dedup_feed_comments(feed_comments(spark, rows)).collect()}
    assert len(out) == 3
    assert (out[("p", 10)].first_seq, out[("p", 10)].text, out[("p", 10)].likes_count,
            out[("p", 10)].n_seen) == (1, "edited", 7, 3)
    assert out[("p", 11)].text is None and out[("p", 11)].owner is None


def test_sessions_split_only_after_more_than_thirty_minutes(spark):
    base = T(2024, 1, 1, 12, 0, 0)
    times = [base, base, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=61),
             base + dt.timedelta(minutes=61, seconds=1)]
    rows = [("p", i, i, "t", t, "u", 0) for i, t in enumerate(times)]
    got = sorted((r.session_start, r.comments) for r in
                 engagement.comment_sessions(feed_comments(spark, rows)).collect())
    assert got == [(base, 3), (base + dt.timedelta(minutes=61), 2)]


def test_exact_duplicate_captions_group_after_normalization(spark):
    rows = [("k1", "a", None, None, None, None, "Hello  World", 1, 0),
            ("k2", "a", None, None, None, None, " hello\tworld\n", 1, 0),
            ("k3", "a", None, None, None, None, "HELLO WORLD", 1, 0),
            ("k4", "a", None, None, None, None, "hello", 1, 0),
            ("k5", "a", None, None, None, None, "   ", 1, 0),
            ("k6", "a", None, None, None, None, None, 1, 0)]
    posts = spark.createDataFrame(rows, FEED_POSTS)
    got = sorted(tuple(r) for r in captions.caption_exact_duplicates(posts).collect())
    assert got == [("k1", "k1", 3), ("k2", "k1", 3), ("k3", "k1", 3)]


def test_pairs_count_each_post_once(spark):
    rows = [("k1", "a", None, None, None, None, "#b #a #b #c", 1, 0),
            ("k2", "a", None, None, None, None, "#A #B", 1, 0),
            ("k3", "a", None, None, None, None, "#solo", 1, 0)]
    posts = spark.createDataFrame(rows, FEED_POSTS)
    got = sorted(tuple(r) for r in captions.hashtag_pairs(posts).collect())
    assert got == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]


def test_profile_history_restarts_a_version_on_change_back(spark):
    snaps = [("u", "N1", None, 1, 1, 1, "2024-06-01 06:00:00"),
             ("u", "N1", None, 2, 1, 1, "2024-06-02 06:00:00.5"),
             ("u", "N2", "bio", 3, 1, 1, "2024-06-03 06:00:00"),
             ("u", "N1", None, 4, 1, 1, "2024-06-04 06:00:00"),
             ("u", "N1", None, 4, 1, 1, "2024-06-04 06:00:00")]
    df = spark.createDataFrame(snaps, PROFILE_SNAPSHOTS)
    hist = sorted(profiles.profile_history(df).collect(), key=lambda r: r.valid_from)
    assert [(r.full_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in hist] == [
        ("N1", 1, 3, False), ("N2", 3, 4, False), ("N1", 4, None, True)]
    latest = profiles.latest_profiles(df.union(spark.createDataFrame(
        [("u", "late", None, 0, 0, 0, "2024-05-01 00:00:00")], PROFILE_SNAPSHOTS))).collect()
    assert [r.ingestion_date for r in latest] == ["2024-06-04 06:00:00"]
    growth = {r.ingestion_date: (r.prev_followers, r.delta) for r in profiles.follower_growth(df).collect()}
    assert growth["2024-06-01 06:00:00"] == (None, None) and growth["2024-06-04 06:00:00"] == (3, 1)


def test_top_k_plan_limits_before_the_shuffle(spark, small):
    from postlake.sources.tables import read_table

    plan = engagement.top_posts_per_account(read_table(spark, small, "feed_posts"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_sessions_and_gaps_cross_midnight(spark):
    t = dt.datetime(2024, 1, 1, 23, 50)
    times = [t, t + dt.timedelta(minutes=20), t + dt.timedelta(hours=5), t + dt.timedelta(days=2)]
    rows = [("p", i, i, "x", s, "u", 0) for i, s in enumerate(times)]
    got = sorted((r.session_start, r.session_end, r.comments) for r in
                 engagement.comment_sessions(feed_comments(spark, rows)).collect())
    assert got == [(times[0], times[1], 2), (times[2], times[2], 1), (times[3], times[3], 1)]
    posts = spark.createDataFrame(
        [(f"k{i}", "o", s, None, None, None, None, 1, 0) for i, s in enumerate(times)], FEED_POSTS)
    gaps = engagement.account_activity_gaps(posts).first()
    assert (gaps.posts, gaps.longest_gap_seconds) == (4, int((times[3] - times[2]).total_seconds()))


def test_word_counts_match_brute_force(spark, small):
    import os
    import unicodedata
    from collections import defaultdict

    import pyarrow.parquet as pq
    import regex

    rows = pq.read_table(os.path.join(small, "feed_comments.parquet")).to_pylist()
    last = {}
    for r in rows:
        key = (r["post_key"], r["id"])
        if key not in last or r["seq"] > last[key]["seq"]:
            last[key] = r
    occ, texts = defaultdict(int), defaultdict(set)
    for key, r in last.items():
        if r["text"] is None:
            continue
        for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKC", r["text"]).lower()):
            occ[w] += 1
            texts[w].add(key)
    want = {w: (occ[w], len(texts[w])) for w in occ}
    got = {r.word: (r.occurrences, r.comments) for r in engagement.comment_word_counts_job(spark, small).collect()}
    assert got == want


def test_no_row_at_a_time_python_in_plans(spark, small):
    jobs = [captions.caption_exact_duplicates_job, engagement.comment_word_counts_job,
            engagement.comment_sessions_job, captions.hashtag_pairs_job]
    for job in jobs:
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan, job.__name__


def test_follower_change_counts_posts_between_snapshots_by_brute_force(spark):
    snaps = [("u", None, None, 10, 1, 1, "2024-06-01 06:00:00"),
             ("u", None, None, 10, 1, 1, "2024-06-01 06:00:00"),
             ("u", None, None, None, 1, 1, "2024-06-03 06:00:00.25"),
             ("u", None, None, 15, 1, 1, "2024-06-03 06:00:00.250000"),
             ("u", None, None, 18, 1, 1, "not a time"),
             ("u", None, None, 30, 1, 1, "2024-06-05 00:00:00"),
             ("v", None, None, 5, 1, 1, "2024-06-02 12:00:00"),
             ("v", None, None, 4, 1, 1, "2024-06-04 12:00:00")]
    day = dt.datetime(2024, 6, 1)
    post_times = [("u", day + dt.timedelta(hours=6)),            # at the first snapshot
                  ("u", day + dt.timedelta(hours=6, seconds=1)),
                  ("u", day + dt.timedelta(days=2, hours=6, microseconds=250000)),
                  ("u", day + dt.timedelta(days=3, hours=23)),
                  ("u", day + dt.timedelta(days=4)),             # at the last snapshot
                  ("u", day + dt.timedelta(days=9)),
                  ("u", None), (None, day + dt.timedelta(days=1)),
                  ("v", day + dt.timedelta(days=3)), ("v", day - dt.timedelta(days=30))]
    posts = spark.createDataFrame(
        [(f"k{i}", o, t, None, None, None, None, 1, 0) for i, (o, t) in enumerate(post_times)], FEED_POSTS)
    got = {(r.username, r.ingestion_date): r for r in profiles.follower_change_vs_posting(
        spark.createDataFrame(snaps, PROFILE_SNAPSHOTS), posts).collect()}

    def parse(text):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            try:
                return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None

    timed = sorted({(u, d, parse(d), f) for u, _, _, f, _, _, d in snaps if parse(d)},
                   key=lambda s: (s[0], s[2], s[1]))
    expected = {}
    for i, (u, d, t, f) in enumerate(timed):
        prev = timed[i - 1] if i and timed[i - 1][0] == u else None
        if prev is None:
            expected[(u, d)] = (None, None, None)
            continue
        n = sum(1 for o, pt in post_times if o == u and pt is not None and prev[2] < pt <= t)
        expected[(u, d)] = (prev[1], n, (t - prev[2]).total_seconds() / 3600)
    assert set(got) == set(expected)
    for key, (prev_d, n, hours) in expected.items():
        r = got[key]
        assert (r.prev_ingestion_date, r.posts_between) == (prev_d, n), key
        assert (r.hours_between is None) == (hours is None)
        assert hours is None or abs(r.hours_between - hours) < 1e-9
    last = got[("u", "2024-06-05 00:00:00")]
    assert (last.posts_between, last.prev_followers, last.delta) == (2, 15, 15)
    assert got[("u", "2024-06-03 06:00:00.25")].delta is None


def test_follower_change_plan_has_no_range_join(spark, small):
    from postlake.sources.tables import read_table

    plan = profiles.follower_change_vs_posting(
        read_table(spark, small, "profile_snapshots"), read_table(spark, small, "feed_posts"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_comment_counts_do_not_read_comment_texts(spark, small):
    posts, comments = (read_table(spark, small, name) for name in ("feed_posts", "feed_comments"))
    for df in (
        engagement.comment_daily_growth(comments),
        engagement.comment_sessions(comments),
        engagement.top_commenters(posts, comments),
        engagement.cross_account_commenters(posts, comments),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema" in plan and "text:string" not in plan


def test_word_counts_shuffle_comments_and_totals_only(spark):
    at = T(2024, 1, 1)
    rows = [("p", 1, 1, "old", at, "u", 0), ("p", 2, 1, "Wow wow  café", at, "u", 0), ("p", 3, 2, "wow CAFÉ", at, "u", 0),
            ("q", 4, 1, "café", at, "v", 0), ("q", 5, 2, None, at, "v", 0), ("q", 6, 3, "?!", at, "v", 0),
            # Comments without a full key count as occurrences alone.
            (None, 7, 4, "wow hm", at, "v", 0), ("q", 8, None, "wow", at, "v", 0)]
    found = engagement.comment_word_counts(feed_comments(spark, rows))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {tuple(r) for r in found.collect()} == {("wow", 5, 2), ("café", 3, 3), ("hm", 1, 0)}
