"""Tables that change at once: failed writes, concurrent loads and compaction."""

import pytest
from pyspark.sql import functions as F

from postlake import versions
from postlake.sinks.layers import overwrite_layer, replace_layer
from postlake.sinks.media import compact_media, read_media_store, store_media
from postlake.sources.tables import read_layer


def numbers(df):
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.mark.parametrize("write", [overwrite_layer, replace_layer])
def test_a_failed_write_leaves_the_old_rows(spark, tmp_path, write):
    root = str(tmp_path)
    write(spark.range(5), root, "silver", "t")
    before = read_layer(spark, root, "silver", "t")
    broken = spark.range(1000, numPartitions=4).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("broken on purpose")).cast("long")).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        write(broken, root, "silver", "t")
    assert numbers(read_layer(spark, root, "silver", "t")) == [0, 1, 2, 3, 4]
    # A table can replace itself, and readers of the old version keep its files.
    write(read_layer(spark, root, "silver", "t").where("id > 2"), root, "silver", "t")
    assert numbers(read_layer(spark, root, "silver", "t")) == [3, 4]
    assert numbers(before) == [0, 1, 2, 3, 4]
    assert len(versions.unused_folders(spark, f"{root}/silver/t")) == 2


def test_plain_folders_are_read_as_they_are(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/bronze")
    assert numbers(read_layer(spark, str(tmp_path), "bronze")) == [0, 1, 2]
    replace_layer(spark.range(1), str(tmp_path), "bronze")
    assert numbers(read_layer(spark, str(tmp_path), "bronze")) == [0]


def test_one_of_two_writers_commits(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.replace_rows(spark.range(1), path)
    before = versions.latest_version(spark, path)
    folder = versions.write_rows(spark.range(2), path)
    versions.commit(spark, path, (folder,), before)
    with pytest.raises(versions.ConcurrentWriteError):
        versions.commit(spark, path, before.folders, before)
    assert numbers(versions.read_version(spark, path)) == [0, 1]


def test_media_uploads_move_no_bytes_and_compact(spark, tmp_path):
    path = str(tmp_path / "objects")
    schema = "name string, path string, modification_time timestamp, content binary"

    def upload(*rows):
        files = spark.createDataFrame(rows, "name string, path string, day int, content binary")
        store_media(files.withColumn("modification_time", F.timestamp_seconds(F.col("day") * 86400)).select(*[
            c.split()[0] for c in schema.split(", ")]), path)

    upload(("a.jpg", "x/a.jpg", 2, b"new"), ("a.jpg", "y/a.jpg", 1, b"old"), ("b.mp4", "b.mp4", 1, b""))
    upload(("c.jpg", "x/c.jpg", 1, b"x"), ("c.jpg", "y/c.jpg", 1, b"y"), ("b.mp4", "b.mp4", 0, b"bb"))
    want = {"media/a.jpg": b"new", "media/b.mp4": b"bb", "media/c.jpg": b"y"}
    assert {r.key: bytes(r.content) for r in read_media_store(spark, path).collect()} == want
    plan = read_media_store(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    compact_media(spark, path)
    assert versions.read_version(spark, path).count() == 3
    assert {r.key: bytes(r.content) for r in read_media_store(spark, path).collect()} == want
    upload(("a.jpg", "a.jpg", 0, b"newer"))
    assert {r.key: bytes(r.content) for r in read_media_store(spark, path).collect()}["media/a.jpg"] == b"newer"
