import uuid

import pytest
from pyspark.sql import functions as F

from postlake.plans import silver
from postlake.sinks.layers import SchemaChangeError, overwrite_layer
from postlake.sources.tables import read_layer
from postlake.sources.tables import read_table

from fixtures import hand_worked_bronze
from sqlcheck import assert_same_rows, sample_folders


def test_silver_tables_of_hand_worked_posts(spark):
    b = hand_worked_bronze(spark)
    posts = silver.silver_posts(b)
    assert posts.count() == 4
    a = posts.where("id = 'a'").first()
    assert a.created_date == "2023-11-14 22:13:20"
    comments = silver.silver_comments(b).collect()
    assert len(comments) == 5
    assert [c.comment_id for c in comments if c.post_id == "a"] == ["9", "2"]
    assert [c.created_date for c in comments if c.comment_id == "2"] == [None]
    assert silver.silver_hashtags(b).count() == 6
    assert silver.silver_mentions(b).count() == 3


def test_silver_plan_prunes_nested_columns(spark, small):
    bronze = read_table(spark, small, "bronze_posts")
    plan = silver.silver_hashtags(bronze)._jdf.queryExecution().executedPlan().toString()
    assert "results:struct<id:string,hashtags:array<string>>" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("job,sql", [
    (silver.build_silver_posts, silver.SILVER_POSTS_SQL),
    (silver.build_silver_comments, silver.SILVER_COMMENTS_SQL),
    (silver.build_silver_hashtags, silver.SILVER_HASHTAGS_SQL),
    (silver.build_silver_mentions, silver.SILVER_MENTIONS_SQL),
])
def test_jobs_match_reference_sql(spark, data_dir, job, sql):
    for folder in sample_folders(data_dir):
        assert_same_rows(job(spark, folder), folder, sql)


def test_overwrite_refuses_a_changed_schema(spark, tmp_path):
    root = str(tmp_path)
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    overwrite_layer(df, root, "silver", "t")
    overwrite_layer(df, root, "silver", "t")
    with pytest.raises(SchemaChangeError):
        overwrite_layer(df.withColumn("w", F.lit(1)), root, "silver", "t")


def test_replace_accepts_a_new_schema(spark, tmp_path):
    from postlake.sinks.layers import replace_layer

    root = str(tmp_path)
    replace_layer(spark.createDataFrame([("a", 1)], "k string, v long"), root, "silver", "t")
    replace_layer(spark.createDataFrame([("b", "x", 2)], "k string, w string, v long"), root, "silver", "t")
    got = read_layer(spark, root, "silver", "t")
    assert got.columns == ["k", "w", "v"] and [tuple(r) for r in got.collect()] == [("b", "x", 2)]
