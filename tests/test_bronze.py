from postlake.plans import bronze
from postlake.plans.silver import silver_posts
from postlake.schemas import BRONZE

from fixtures import hand_worked_bronze


def res(pid, likes, comments=None):
    return (pid, pid, 1700000000, "photo", "u", None, "c", likes, ["t"], [], 1, comments, "i")


def test_latest_versions_pick_time_then_operation(spark):
    rows = [
        ("a", res("a", 1), "r", "100", "e1", "create"),
        ("a", res("a", 2), "r", "200", "e2", "replace"),
        ("a", res("a", 9), "r", "150", "e3", "replace"),   # late, older version
        ("b", res("b", 1), "r", "100", "e4", "create"),
        ("b", None, "r", "300", "e5", "delete"),
        ("b", res("b", 5), "r", "300", "e6", "replace"),   # same time, weaker than delete
        ("c", None, "r", "100", "e7", "create"),           # create without results
        ("d", res("d", 1, [("1", "x", "d", "old", 1), ("1", "x", "d", "new", 2)]), "r", "5", "e8", "create"),
        ("d", res("d", 1, [("1", "x", "d", "old", 1), ("1", "x", "d", "new", 2)]), "r", "5", "e8", "create"),
    ]
    df = spark.createDataFrame(rows, BRONZE)
    out = {r.id: r for r in bronze.latest_post_versions(df).collect()}
    assert set(out) == {"a", "c", "d"}
    assert (out["a"].likes, out["a"].version_ts, out["a"].versions) == (2, 200, 3)
    assert out["c"].result_id is None and out["c"].comments is None
    assert out["d"].comments["1"].text == "new" and out["d"].versions == 1
    by_media = {r.media: r.documents for r in bronze.media_by_type(df).collect()}
    assert by_media == {"photo": 2}


def test_quality_report_lists_every_check(spark):
    b = hand_worked_bronze(spark)
    got = dict(tuple(r) for r in bronze.bronze_quality_report(b.union(b.where("id = 'a'"))).collect())
    assert set(got) == set(bronze.QUALITY_CHECKS)
    assert got["null_hashtag"] == 1 and got["bad_comment_date"] == 2
    assert got["repeated_rows"] == 1 and got["null_results"] == 0


def test_incremental_refresh_resumes_without_loss_or_doubles(spark, tmp_path):
    rows = [(f"p{i}", res(f"p{i}", i), "r", str(100 + (i // 2)), f"e{i}", "create") for i in range(10)]
    df = spark.createDataFrame(rows, BRONZE)
    out, state = str(tmp_path / "silver"), str(tmp_path / "state")
    ts = df["_ts"].cast("long")
    assert bronze.refresh_silver_posts_incremental(df.where(ts <= 102), out, state) == 102
    # A run that stopped after writing but before committing its mark is redone.
    bronze.refresh_silver_posts_incremental(df.where(ts <= 103), out + "_tmp", state + "_tmp")
    assert bronze.refresh_silver_posts_incremental(df, out, state) == 104
    assert bronze.refresh_silver_posts_incremental(df, out, state) == 104
    got = sorted(r.id for r in bronze.read_incremental_silver(spark, out).collect())
    assert got == sorted(r.id for r in silver_posts(df).collect())
