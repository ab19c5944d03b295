import datetime as dt
import os

from postlake.plans.bronze import latest_post_versions
from postlake.plans.profiles import latest_profiles
from postlake.schemas import BRONZE, FEED_COMMENTS, PROFILE_SNAPSHOTS
from postlake.streaming import jobs
from postlake.versions import latest_version, read_version


def land(df, folder, name, part):
    """Write one arriving file of table ``name`` into ``folder``."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_{name}_{part}"))
    src = [f for f in os.listdir(os.path.join(folder, f"_{name}_{part}")) if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, f"_{name}_{part}", src), os.path.join(folder, f"{name}-{part}.parquet"))


def test_profile_upsert_survives_restarts_and_ignores_late_rows(spark, tmp_path):
    folder, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(folder)
    waves = [
        [("u", "A", None, 1, 1, 1, "2024-06-02 00:00:00"), ("v", "V", "b", 1, 1, 1, "2024-06-01 00:00:00")],
        [("u", "old", None, 0, 0, 0, "2024-06-01 00:00:00.000001")],
        [("u", "B", None, 2, 1, 1, "2024-06-03 00:00:00"), ("u", "B", None, 2, 1, 1, "2024-06-03 00:00:00")],
    ]
    for i, rows in enumerate(waves):
        land(spark.createDataFrame(rows, PROFILE_SNAPSHOTS), folder, "profile_snapshots", i)
        jobs.profile_upsert(jobs.read_stream(spark, folder, "profile_snapshots"), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.current_profiles(spark, out).collect())
    all_rows = spark.createDataFrame([r for w in waves for r in w], PROFILE_SNAPSHOTS)
    assert got == sorted(tuple(r) for r in latest_profiles(all_rows).collect())
    assert [g[1] for g in got] == ["B", "V"]


def test_bronze_upsert_applies_deletes_across_restarts(spark, tmp_path):
    folder, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(folder)

    def res(pid, likes):
        return (pid, pid, 1, "photo", "u", None, "c", likes, [], [], 1, [], "i")

    waves = [
        [("a", res("a", 1), "r", "100", "e1", "create"), ("b", res("b", 1), "r", "100", "e2", "create")],
        [("b", None, "r", "200", "e3", "delete"), ("a", res("a", 5), "r", "300", "e4", "replace")],
        [("a", res("a", 2), "r", "150", "e5", "replace"), ("b", res("b", 1), "r", "100", "e2", "create")],
    ]
    for i, rows in enumerate(waves):
        land(spark.createDataFrame(rows, BRONZE), folder, "bronze_posts", i)
        jobs.bronze_upsert(jobs.read_stream(spark, folder, "bronze_posts"), out, ckpt).awaitTermination()
    got = [(r.id, r.likes, r.version_ts) for r in jobs.current_posts(spark, out).collect()]
    assert got == [("a", 5, 300)]
    batch = latest_post_versions(spark.createDataFrame([r for w in waves for r in w], BRONZE))
    assert [(r.id, r.likes, r.version_ts) for r in batch.collect()] == got


def test_comment_counts_and_dedup_across_restarts(spark, tmp_path):
    folder = str(tmp_path / "in")
    os.makedirs(folder)
    t = dt.datetime(2024, 1, 1)
    waves = [
        [("p", 1, 10, "a", t, "u", 0), ("p", 2, 11, "b", t + dt.timedelta(hours=1), "u", 0)],
        [("p", 3, 10, "a", t, "u", 3), ("q", 1, 12, "c", t, None, 0), ("p", 3, 10, "a", t, "u", 3)],
    ]
    counts_out, dedup_out = str(tmp_path / "counts"), str(tmp_path / "dedup")
    for i, rows in enumerate(waves):
        land(spark.createDataFrame(rows, FEED_COMMENTS), folder, "feed_comments", i)
        src = jobs.read_stream(spark, folder, "feed_comments")
        for q in jobs.comment_counts(src, counts_out, str(tmp_path / "c1")):
            q.awaitTermination()
        jobs.comment_dedup(jobs.read_stream(spark, folder, "feed_comments"), dedup_out,
                           str(tmp_path / "c2")).awaitTermination()
    counts = sorted(tuple(r) for r in jobs.current_comment_counts(spark, counts_out).collect())
    assert counts == [("p", 2, t + dt.timedelta(hours=1)), ("q", 1, t)]
    dedup = spark.read.parquet(dedup_out).drop("_batch")
    assert dedup.count() == 3


def test_late_comments_are_diverted_not_dropped(spark, tmp_path):
    folder, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(folder)
    t = dt.datetime(2024, 1, 10, 12, 0, 0)
    waves = [
        [("p", 1, 1, "a", t, "u", 0), ("p", 2, 2, "b", t + dt.timedelta(minutes=10), "u", 0)],
        # Watermark is now 12:10 - 6 h = 06:10; 05:00 is late, 07:00 is not.
        # A comment seen again doesn't count again.
        [("p", 3, 3, "c", t - dt.timedelta(hours=7), "u", 0), ("p", 4, 1, "a", t, "u", 9), ("q", 1, 4, "d", t - dt.timedelta(hours=5), "u", 0)],
    ]
    for i, rows in enumerate(waves):
        land(spark.createDataFrame(rows, FEED_COMMENTS), folder, "feed_comments", i)
        jobs.late_comments(jobs.read_stream(spark, folder, "feed_comments"), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.hourly_with_late(spark, out).collect())
    assert got == [
        ("p", dt.datetime(2024, 1, 10, 5), 0, 1),
        ("p", dt.datetime(2024, 1, 10, 12), 2, 0),
        ("q", dt.datetime(2024, 1, 10, 7), 1, 0),
    ]


def test_hashtag_windows_update_across_restarts(spark, tmp_path):
    from postlake.schemas import FEED_POSTS

    folder, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(folder)
    t = dt.datetime(2024, 1, 10, 12, 30)
    waves = [
        [("k1", "o", t, None, None, None, "#a #a #b", 1, 0)],
        [("k2", "o", t + dt.timedelta(minutes=20), None, None, None, "#A", 1, 0),
         ("k3", "o", t - dt.timedelta(days=3), None, None, None, "#a", 1, 0),
         ("k4", "o", None, None, None, None, "#a", 1, 0)],
    ]
    for i, rows in enumerate(waves):
        land(spark.createDataFrame(rows, FEED_POSTS), folder, "feed_posts", i)
        jobs.hashtag_windows(jobs.read_stream(spark, folder, "feed_posts"), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.current_windows(spark, out).collect())
    assert got == [
        (dt.datetime(2024, 1, 7, 12), "a", 1),
        (dt.datetime(2024, 1, 10, 12), "a", 2),
        (dt.datetime(2024, 1, 10, 12), "b", 1),
    ]


def test_raw_file_ingest_processes_each_file_once_across_restarts(spark, tmp_path):
    import json as _json

    from postlake.streaming.ingest import (
        ingest_raw_files,
        ingested_documents,
        quarantined_files,
        read_raw_file_stream,
    )

    landing = tmp_path / "landing" / "posts"
    landing.mkdir(parents=True)
    out = {k: str(tmp_path / k) for k in ("bronze", "quarantine", "ckpt")}

    def run():
        files = read_raw_file_stream(spark, str(tmp_path / "landing"), max_files=1)
        ingest_raw_files(files, str(tmp_path / "landing"), out["bronze"], out["quarantine"],
                         out["ckpt"], "https://m.example").awaitTermination()

    # Raw files made up for the test, including a broken one and a wrong suffix.
    (landing / "a_20240601.json").write_text(_json.dumps({"data": {"uuid": "u1", "date": 1}}))
    (landing / "b_20240601.json").write_text('{"k": {"date": 1')
    run()
    (landing / "c_20240602.json").write_text(_json.dumps({"k2": {"date": 2}, "k3": {}}))
    (landing / "d_20240602.JSON").write_text("{}")
    (landing / "e_20240602.json").write_text(_json.dumps({"data": {"uuid": "u1", "date": 1}}))
    run()
    run()
    docs = sorted((r.path, r.id) for r in ingested_documents(spark, out["bronze"]).collect())
    assert docs == [("posts/a_20240601.json", "u1"), ("posts/c_20240602.json", "k2"),
                    ("posts/c_20240602.json", "k3"), ("posts/e_20240602.json", "u1")]
    bad = sorted(tuple(r) for r in quarantined_files(spark, out["quarantine"]).collect())
    assert bad == [("posts/b_20240601.json", "malformed"), ("posts/d_20240602.JSON", "name")]


def test_raw_file_ingest_lists_a_batch_in_few_tasks(spark, tmp_path):
    from postlake.streaming.ingest import ingest_raw_files, ingested_documents, read_raw_file_stream

    landing, out = tmp_path / "landing", str(tmp_path / "bronze")
    landing.mkdir()
    count = 4 * spark.sparkContext.defaultParallelism + 33
    for i in range(count):
        (landing / f"{i}.json").write_text('{"k": {"date": 1}}')
    query = ingest_raw_files(read_raw_file_stream(spark, str(landing)), str(landing), out, str(tmp_path / "quarantine"),
                             str(tmp_path / "ckpt"), "https://m.example")
    query.awaitTermination()
    assert ingested_documents(spark, out).count() == count
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < count
