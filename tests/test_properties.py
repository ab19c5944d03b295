"""Property tests: small random inputs against brute force in plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.operators.quantiles import exact_quantiles
from postlake.operators.ranking import rows_at_max, top_with_ties

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

likes = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
tags = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "b", " a"])), max_size=4))


@SETTINGS
@given(st.lists(likes, max_size=12))
def test_winners_are_exactly_the_rows_at_the_maximum(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v long")
    got = sorted(r.k for r in rows_at_max(df, "v").collect())
    known = [v for v in values if v is not None]
    if not values:
        want = []
    elif not known:
        want = list(range(len(values)))
    else:
        want = [i for i, v in enumerate(values) if v == max(known)]
    assert got == want
    again = sorted(r.k for r in rows_at_max(df.repartition(3), "v").collect())
    assert again == got


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(0, 4)), max_size=15), st.integers(1, 3))
def test_top_with_ties_matches_rank_definition(spark, rows, k):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "i int, g string, v long")
    got = sorted(r.i for r in top_with_ties(df, ["g"], "v", k).collect())
    want = sorted(i for i, (g, v) in enumerate(rows)
                  if 1 + sum(1 for g2, v2 in rows if g2 == g and v2 > v) <= k)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 30)),
                min_size=1, max_size=40))
def test_exact_quantiles_equal_spark_percentile(spark, rows):
    from pyspark.sql import functions as F

    from postlake.operators.quantiles import exact_quantiles

    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: (r.n, r.q0, r.q1, r.max_value)
           for r in exact_quantiles(df, "k", "v", [0.5, 0.9], partitions=3).collect()}
    want = {r.k: (r.n, r.p[0], r.p[1], r.m) for r in df.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", [0.5, 0.9]).alias("p"),
        F.max("v").alias("m")).collect()}
    assert got == want


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(40_000).selectExpr("id % 97 AS k", "pmod(hash(id), 1000) AS v")
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = exact_quantiles(rows, "k", "v", [0.5, 0.9], partitions=13).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    want = rows.groupBy("k").agg(F.expr("percentile(v, array(0.5, 0.9))").alias("q")).collect()
    assert {r.k: [r.q0, r.q1] for r in got} == {r.k: r.q for r in want}
