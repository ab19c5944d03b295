"""Vector operators against brute force, and url rules and reputation on small rows."""

import numpy as np
import pytest

from postlake.llm import nearest, url_reputation, vector_duplicates

ODD = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (905, []), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 8))
    near = np.repeat(centres[:8], 20, axis=0) + 0.12 * rng.standard_normal((160, 8))
    return np.concatenate([centres, near, centres[:5], 3 * centres[:2]])


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>")


def test_links_equal_brute_force(embeddings, vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.array([component[row].min() for row in linked])
    rows = {r["vec_id"]: r for r in vector_duplicates.link_vectors(embeddings).collect()}
    assert len(rows) == len(vectors) + len(ODD)
    for i in range(len(vectors)):
        assert (rows[i]["n_links"], rows[i]["component_id"]) == (linked[i].sum() - 1, component[i])
    assert all(rows[i]["n_links"] == 0 and rows[i]["component_id"] == i for i, _ in ODD)
    assert vector_duplicates.link_vectors(embeddings.limit(0)).count() == 0


def test_blocks_walk_finds_all_near_pairs():
    rng = np.random.default_rng(6)
    a = np.repeat(rng.standard_normal((300, 4)), 5, axis=0) + 0.02 * rng.standard_normal((1500, 4))
    units = a / np.linalg.norm(a, axis=1, keepdims=True)
    tree = vector_duplicates.CoverTree(a, 0.05)
    assert len(tree.levels) > 2
    found = sum(len(i) for i, _ in vector_duplicates.near_pairs(a, a, 0.99, same=True))
    assert found == np.triu(units @ units.T >= 0.99, 1).sum()


def test_nearest_find_nine_of_ten(embeddings, vectors):
    found = nearest.nearest(embeddings.where("vec_id % 10 = 0 or vec_id > 899"), embeddings, k=5).collect()
    hits, queries = 0, range(0, len(vectors), 10)
    for q in queries:
        rows = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        assert [r["score"] for r in rows] == pytest.approx([away[r["vec_id"]] for r in rows])
        hits += len({r["vec_id"] for r in rows} & {i for i in np.argsort(away, kind="stable") if i != q and (away < away[i]).sum() <= 5})
    assert {r["query_id"] for r in found} == set(queries) and hits >= 0.9 * 5 * len(queries)


def test_rules_and_reputation_judge_urls(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.Example.org/es/1"), (2, "x://example.org/en/12?q"), (3, "h://b.org"), (4, "http://bad.net/x://y"), (5, "no url"),
         (6, None), (7, "http://good.net#f"), (8, "h://notexample.org/es/")],
        "page_id long, url string",
    )
    outcomes = spark.createDataFrame(
        [("bad.net", True)] * 60 + [("good.net", False)] * 200 + [("rare.net", True), ("x.net", None)], "host string, bad boolean"
    )
    reputation = url_reputation.host_reputation(outcomes)
    rates = {r["host"]: r["rate"] for r in reputation.collect()}
    assert rates["good.net"] < rates["rare.net"] < rates["bad.net"]
    assert rates["good.net"] < rates["x.net"] < rates["bad.net"]
    rows = url_reputation.judge_urls(pages, reputation, url_reputation.RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("b.org", "", None, "allow"),
        ("bad.net", "/x://y", None, "block"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("good.net", "", None, "allow"),
        ("notexample.org", "/es/", "org/", "allow"),
    ]
    assert url_reputation.judge_urls(pages, url_reputation.host_reputation(outcomes.limit(0)), []).count() == 8


def test_hosts_without_outcomes_are_judged_by_their_domain(spark):
    outcomes = spark.createDataFrame(
        [("a.bad.org", True)] * 60 + [("a.good.org", False)] * 200 + [("new.bad.org", None), ("new.good.org", None)],
        "host string, bad boolean",
    )
    pages = spark.createDataFrame([(1, "h://new.bad.org/"), (2, "h://new.good.org/")], "page_id long, url string")
    for known, verdicts in ((outcomes, ["block", "allow"]), (outcomes.where("bad is null"), ["allow", "allow"])):
        rows = url_reputation.judge_urls(pages, url_reputation.host_reputation(known), []).orderBy("page_id").collect()
        assert [r["verdict"] for r in rows] == verdicts
