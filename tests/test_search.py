"""Ranked search against a plain computation over all texts."""

import math
import os
import unicodedata
from collections import Counter

import pytest
from sqlcheck import duck, sample_folders

from postlake.plans import search
from postlake.plans.engagement import DEDUP_FEED_COMMENTS_SQL
from postlake.sinks.layers import stored_copy
from postlake.versions import replace_rows


def words_of(text):
    folded = unicodedata.normalize("NFKC", text or "").lower()
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in folded).split()


def ranked(texts, query):
    """Scores of all matching posts, by the formula."""
    counts = {key: Counter(w for t in parts for w in words_of(t)) for key, parts in texts.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    scores = Counter()
    for word in set(words_of(query)):
        n = sum(word in c for c in counts.values())
        for key, c in counts.items():
            if word in c:
                damping = 1.2 * (0.25 + 0.75 * c.total() / mean)
                scores[key] += math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * 2.2 * c[word] / (c[word] + damping)
    return {k: round(s, 6) for k, s in scores.items()}


def test_search_matches_brute_force(spark, data_dir):
    for folder in sample_folders(data_dir):
        con = duck(folder)
        texts = {key: [caption] for key, caption in con.execute("SELECT post_key, caption FROM feed_posts").fetchall()}
        for key, text in con.execute(f"SELECT post_key, text FROM ({DEDUP_FEED_COMMENTS_SQL})").fetchall():
            if key in texts:
                texts[key].append(text)
        rows = search.search_posts_job(spark, folder).collect()
        for query in search.SEARCHES:
            scores = ranked(texts, query)
            got = {r.post_key: (r.score, r.rank) for r in rows if r.search == query}
            assert len(got) >= min(10, len(scores))
            for key, (score, rank) in got.items():
                assert score == pytest.approx(scores[key], abs=2e-6)
                assert abs(rank - 1 - sum(s > scores[key] + 2e-6 for s in scores.values())) <= sum(
                    abs(s - scores[key]) <= 2e-6 for s in scores.values()) - 1


def test_searches_read_the_index_only(spark, tmp_path):
    posts = spark.createDataFrame([("a", "Café CAFÉ"), ("b", "café bar"), ("c", None)], "post_key string, caption string")
    comments = spark.createDataFrame(
        [("c", 1, 1, "the bar"), ("c", 2, 1, "a pub"), ("gone", 1, 1, "bar")], "post_key string, seq long, id long, text string")
    path = os.path.join(tmp_path, "index")
    search.build_search_index(posts, comments, path)
    found = search.search_posts(spark, path, ("CAFÉ café", "pub", "bar", "none", "", "?"))
    assert [(r.search, r.post_key) for r in found.orderBy("search", "rank").collect()] == [
        ("CAFÉ café", "a"), ("CAFÉ café", "b"), ("bar", "b"), ("pub", "c")]
    assert "word" in found._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1][:80]
    search.build_search_index(posts.limit(0), comments, path)
    assert search.search_posts(spark, path, ("bar",)).count() == 0


def test_all_words_are_shuffled_once_to_lay_out_the_index(spark, tmp_path, monkeypatch):
    plans, copies = [], {}

    def stored(df, purpose):
        copies[purpose] = stored_copy(df, purpose)
        return copies[purpose]

    def kept(index, path):
        plans.append(index._jdf.queryExecution().executedPlan().toString())
        return replace_rows(index, path)

    monkeypatch.setattr(search, "replace_rows", kept)
    monkeypatch.setattr(search, "stored_copy", stored)
    posts = spark.createDataFrame(
        [("a", "red car"), ("a", "red car"), (None, "red bus"), ("b", None), ("c", "blue car CAR")], "post_key string, caption string")
    comments = spark.createDataFrame(
        [("b", 1, 1, "red"), ("b", 2, 2, None), (None, 1, 1, "red blue")], "post_key string, seq long, id long, text string")
    path = os.path.join(tmp_path, "index")
    search.build_search_index(posts, comments, path)
    assert plans[0].count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plans[0]
    assert {tuple(r) for r in copies["word-spread"].collect()} == {("red", 3), ("car", 2)}
    # A post without a key can't be found, but its words count in what others are worth.
    found = {(r.search, r.post_key): r.score for r in search.search_posts(spark, path, ("red", "car", "blue", "bus")).collect()}
    assert found == {
        ("blue", "c"): 1.150886, ("car", "c"): 1.05536, ("car", "a"): 0.939527, ("red", "b"): 0.677596, ("red", "a"): 0.578435}
