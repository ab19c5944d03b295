import math
import random

import numpy as np

from postlake.operators.graph import component_sizes, connected_components, pagerank
from postlake.plans import approx
from postlake.schemas import FEED_POSTS


def posts_with(spark, captions):
    return spark.createDataFrame(
        [(f"k{i:03d}", "o", None, "u", None, None, c, 1, 0) for i, c in enumerate(captions)], FEED_POSTS
    )


def jaccard(a, b):
    def grams(t):
        w = " ".join(t.lower().split()).split(" ")
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    x, y = grams(a), grams(b)
    return len(x & y) / len(x | y)


def test_near_duplicates_find_edited_copies(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    captions = []
    for _ in range(30):
        base = [rnd.choice(vocab) for _ in range(40)]
        captions.append(" ".join(base))
        edited = list(base)
        edited[rnd.randrange(40)] = "zz"
        captions.append(" ".join(edited))
    captions += ["too short", "Hello there World", " hello   THERE world"]
    got = {(r.post_a, r.post_b): r.similarity for r in
           approx.near_duplicate_pairs(posts_with(spark, captions)).collect()}
    keys = [f"k{i:03d}" for i in range(len(captions))]
    truth = {}
    for i in range(len(captions)):
        for j in range(i + 1, len(captions)):
            if len(captions[i].split()) >= 3 and len(captions[j].split()) >= 3:
                s = jaccard(captions[i], captions[j])
                if s >= 0.7:
                    truth[(keys[i], keys[j])] = s
    high = {k for k, v in truth.items() if v >= 0.8}
    assert len(high & set(got)) >= 0.9 * len(high)
    assert set(got) <= set(truth)
    assert all(abs(got[k] - truth[k]) <= 0.1 for k in got)
    assert got[(keys[-2], keys[-1])] == 1.0


def test_sample_is_reproducible_and_layout_independent(spark):
    posts = posts_with(spark, ["c"] * 5000)
    a = sorted(r.post_key for r in approx.stratified_post_sample(posts, seed=9).collect())
    b = sorted(r.post_key for r in approx.stratified_post_sample(posts.repartition(7), seed=9).collect())
    assert a == b
    assert abs(len(a) - 50) <= 4 * math.sqrt(0.0099 * 5000) + 1


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([("f",), ("g",)], "node string")
    got = {r.node: (r.component, r.size) for r in component_sizes(connected_components(df, nodes)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1), "g": ("g", 1)}


def test_pagerank_solves_the_linear_system(spark):
    edges = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 2.0),
             ("c", "e", 1.0)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    m = np.array([w[i] / w[i].sum() if w[i].sum() else np.full(n, 1.0 / n) for i in range(n)])
    want = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    assert max(abs(got[k] - want[idx[k]]) for k in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_on_random_graphs_and_long_chains(spark):
    rnd = random.Random(5)
    for trial in range(3):
        n = 60
        edges = [(f"n{rnd.randrange(n):02d}", f"n{rnd.randrange(n):02d}") for _ in range(45)]
        edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]   # a long chain
        df = spark.createDataFrame(edges, "src string, dst string")
        got = {r.node: r.component for r in connected_components(df).collect()}
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x
        for a, b in edges:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        want = {x: find(x) for x in parent}
        assert got == want, trial
