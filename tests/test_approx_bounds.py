"""Approximate jobs against exact answers computed by DuckDB, with the error
bounds the dashboards rely on."""

import math
import os

from postlake.plans import approx
from sqlcheck import duck


def within(estimate, exact, rel):
    return abs(estimate - exact) <= max(2, rel * exact)


def test_distinct_estimates_stay_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duck(folder)
    exact = dict(con.execute(
        "SELECT p.owner, count(DISTINCT c.owner) FROM feed_comments c JOIN feed_posts p USING (post_key) "
        "WHERE p.owner IS NOT NULL AND c.owner IS NOT NULL GROUP BY 1").fetchall())
    est = {r.account: r.estimate for r in approx.approx_distinct_commenters_job(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], exact[k], 0.15) for k in exact)
    assert sum(within(est[k], exact[k], 0.05) for k in exact) >= 0.95 * len(exact)

    exact_days = dict(con.execute(
        r"SELECT CAST(date AS DATE), count(DISTINCT h) FROM (SELECT date, unnest(regexp_extract_all("
        r"lower(caption), '#([\p{L}\p{N}_]+)', 1)) AS h FROM feed_posts WHERE caption IS NOT NULL "
        r"AND date IS NOT NULL) GROUP BY 1").fetchall())
    days = {r.day: r.estimate for r in approx.approx_daily_distinct_hashtags_job(spark, folder).collect()}
    assert set(days) == set(exact_days)
    assert all(within(days[k], exact_days[k], 0.15) for k in exact_days)


def test_quantile_ranks_stay_within_one_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    values = {}
    for owner, likes in duck(folder).execute(
            "SELECT owner, likes FROM feed_posts WHERE owner IS NOT NULL AND likes IS NOT NULL").fetchall():
        values.setdefault(owner, []).append(likes)
    for r in approx.approx_like_quantiles_job(spark, folder).collect():
        v = sorted(values[r.owner])
        n = len(v)
        assert r.n == n
        for q, answer in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == answer]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= math.ceil(0.01 * n)


def test_top_hashtags_are_the_exact_leaders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    counts = dict(duck(folder).execute(
        r"SELECT h, count(*) FROM (SELECT unnest(regexp_extract_all(lower(caption), "
        r"'#([\p{L}\p{N}_]+)', 1)) AS h FROM feed_posts WHERE caption IS NOT NULL) GROUP BY 1").fetchall())
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = approx.approx_top_hashtags_job(spark, folder).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    assert all(abs(r.estimate - counts[r.hashtag]) <= 0.001 * total for r in got)
    names = {r.hashtag for r in got}
    assert all(h in names for h, c in counts.items() if c > c20 + 0.002 * total)
    assert not any(counts[h] < c20 - 0.002 * total for h in names)
