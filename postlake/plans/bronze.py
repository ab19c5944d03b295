"""Bronze change history: current documents, engagement by media type, data
quality, and incremental silver refresh.

Bronze rows are change records from the document store: ``create``,
``replace`` (a later version) and ``delete``, ordered by the store's write time
``_ts``.  The current version of a document is chosen with one hash aggregate
per envelope id (``max_by`` over ``(_ts, operation strength)``), which combines
map-side, so a document with a long history does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.time import parse_second_text
from postlake.plans.context import inputs
from postlake.plans.silver import silver_posts

RESULT_FIELDS = [
    "uuid", "date", "media", "media_url", "video_viewers_count", "caption", "likes",
    "hashtags", "mentions", "post_comments",
]

# Strength of a change at equal store time: a delete beats a replace, which
# beats a create.
OP_STRENGTH = {"create": 1, "replace": 2, "delete": 3}


def op_strength(op: Column) -> Column:
    expr = F.lit(0)
    for name, rank in OP_STRENGTH.items():
        expr = F.when(op == name, F.lit(rank)).otherwise(expr)
    return expr


def change_order(ts: Column, op: Column) -> Column:
    """Ordering of change rows: store time as an integer, then operation strength."""
    return F.struct(ts.try_cast("long").alias("ts"), op_strength(op).alias("op"))


def comments_array_to_map(arr: Column) -> Column:
    """Comment array to a map by ``comment_id`` in document order (the later
    entry wins on a repeated id; elements without an id are dropped; null
    stays null).

    Arrays whose ids are all distinct, the normal case, convert in one pass.
    Arrays with repeats are sorted by (id, position descending) so each id's
    last entry leads its run, cut by a neighbour test and put back in position
    order: n log n, which matters for a post with thousands of comments.
    """
    keyed = F.filter(arr, lambda c: c["comment_id"].isNotNull())

    def body(c):
        return F.struct(c["author"].alias("author"), c["date"].alias("date"),
                        c["text"].alias("text"), c["likes"].alias("likes"))

    fast = F.map_from_entries(
        F.transform(keyed, lambda c: F.struct(c["comment_id"].alias("key"), body(c).alias("value")))
    )
    indexed = F.transform(
        keyed,
        lambda c, i: F.struct(c["comment_id"].alias("k"), (-i).alias("neg_pos"), body(c).alias("v")),
    )
    ordered = F.array_sort(indexed)
    # Pair each entry with the previous entry's id without a lambda reaching
    # back into the array (which would redo the sort for every element).
    previous_ids = F.concat(F.array(F.lit(None).cast("string")), F.transform(ordered, lambda e: e["k"]))
    paired = F.arrays_zip(ordered.alias("e"), previous_ids.alias("prev"))
    last = F.transform(
        F.filter(paired, lambda x: x["e"].isNotNull()
                 & F.coalesce(x["e"]["k"] != x["prev"], F.lit(True))),
        lambda x: x["e"],
    )
    by_position = F.array_sort(F.transform(
        last, lambda e: F.struct((-e["neg_pos"]).alias("pos"), e["k"].alias("key"), e["v"].alias("value"))
    ))
    slow = F.map_from_entries(
        F.transform(by_position, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    )
    unique = F.size(F.array_distinct(F.transform(keyed, lambda c: c["comment_id"]))) == F.size(keyed)
    return F.when(arr.isNotNull(), F.when(unique, fast).otherwise(slow))


def current_versions(bronze: DataFrame, results: Column | None = None) -> DataFrame:
    """Per envelope id the winning change row (deletes dropped), as
    ``id, results, version_ts, versions``.

    ``results`` may replace the stored struct with a smaller one, so that a
    report carries (and the scan reads) only the fields it uses.  A document's
    few version tags are gathered as a set: a distinct count beside the
    document would shuffle whole documents twice.
    """
    payload = F.col("results") if results is None else results
    order = change_order(F.col("_ts"), F.col("__usr_opType"))
    picked = bronze.groupBy("id").agg(
        F.max_by(F.struct(payload.alias("results"), "__usr_opType", order.alias("o")), order).alias("w"),
        F.size(F.collect_set("_etag")).cast("long").alias("versions"),
    )
    return picked.where(F.col("w.__usr_opType") != "delete").select(
        "id",
        F.col("w.results").alias("results"),
        F.col("w.o.ts").alias("version_ts"),
        "versions",
    )


def latest_post_versions(bronze: DataFrame) -> DataFrame:
    """The current state of each post document with its results flattened."""
    cur = current_versions(bronze)
    return cur.select(
        "id",
        F.col("results.id").alias("result_id"),
        *[F.col(f"results.{c}").alias(c) for c in RESULT_FIELDS],
        comments_array_to_map(F.col("results.comments")).alias("comments"),
        F.col("results.ingestion_date").alias("ingestion_date"),
        "version_ts",
        "versions",
    )


def latest_post_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze change history collapsed to the current state of each post."""
    return latest_post_versions(inputs(spark, folder).table("bronze_posts"))


def media_by_type(bronze: DataFrame) -> DataFrame:
    """Engagement of current documents grouped by media type (null is a group)."""
    r = F.col("results")
    slim = F.when(r.isNotNull(), F.struct(
        r["media"].alias("media"),
        r["likes"].alias("likes"),
        r["video_viewers_count"].alias("viewers"),
        F.coalesce(F.array_size(r["comments"]), F.lit(0)).alias("n_comments"),
    ))
    cur = current_versions(bronze, slim).where(F.col("results").isNotNull())
    return cur.groupBy(F.col("results.media").alias("media")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg("results.likes").alias("avg_likes"),
        F.avg("results.viewers").alias("avg_viewers"),
        F.avg("results.n_comments").alias("avg_comments"),
    )


def media_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Photo against video engagement over the current post documents."""
    return media_by_type(inputs(spark, folder).table("bronze_posts"))


QUALITY_CHECKS = [
    "null_results",
    "id_mismatch",
    "null_date",
    "bad_comment_date",
    "null_hashtag",
    "empty_media_url",
    "repeated_rows",
]


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Counts of the defects silver passes through silently, one row per check.

    One scan and one global aggregate: array defects are counted inside each
    row with higher-order functions instead of exploding.  Repeated rows are
    counted as rows minus distinct ``_etag`` values; the store gives every
    stored version its own ``_etag``, so rows sharing one are copies.
    """
    r = F.col("results")
    bad_dates = F.size(
        F.filter(
            r["comments"],
            lambda c: c["date"].isNotNull() & parse_second_text(c["date"]).isNull(),
        )
    )
    null_tags = F.size(F.filter(r["hashtags"], lambda h: h.isNull()))
    agg = bronze.agg(
        F.count(F.when(r.isNull(), 1)).alias("null_results"),
        F.count(F.when(r["id"].isNull() | (r["id"] != F.col("id")), 1)).alias("id_mismatch"),
        F.count(F.when(r.isNotNull() & r["date"].isNull(), 1)).alias("null_date"),
        F.coalesce(F.sum(F.when(bad_dates > 0, bad_dates)), F.lit(0)).alias("bad_comment_date"),
        F.coalesce(F.sum(F.when(null_tags > 0, null_tags)), F.lit(0)).alias("null_hashtag"),
        F.count(F.when(r["media_url"] == "", 1)).alias("empty_media_url"),
        (F.count(F.lit(1)) - F.count_distinct("_etag")).alias("repeated_rows"),
    )
    stacked = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in QUALITY_CHECKS)
    return agg.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check, failures)")


def bronze_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality defects in bronze that the silver jobs pass through."""
    return bronze_quality_report(inputs(spark, folder).table("bronze_posts"))


# ---------------------------------------------------------------------------
# Incremental silver refresh with a persisted high-water mark.
# ---------------------------------------------------------------------------


def _read_mark(spark: SparkSession, state_path: str):
    from pyspark.sql.utils import AnalysisException

    try:
        rows = spark.read.parquet(state_path).agg(F.max("mark")).collect()
    except AnalysisException:
        return None
    return rows[0][0]


def refresh_silver_posts_incremental(
    bronze: DataFrame, silver_path: str, state_path: str
) -> int | None:
    """Append silver rows of bronze rows newer than the stored high-water mark.

    Each run processes bronze rows with ``_ts`` (as an integer) above the mark
    kept from the previous run, then advances the mark to the largest ``_ts``
    it processed.  The appended rows go to a partition named by the mark the
    run started from, written with dynamic partition overwrite; the mark is
    committed last.  A run that stops before its commit is redone from the
    same mark and rewrites the same partition, so no row is lost or doubled.
    Returns the new mark.
    """
    spark = bronze.sparkSession
    mark = _read_mark(spark, state_path)
    ts = F.col("_ts").try_cast("long")
    new = bronze.where(ts > F.lit(mark)) if mark is not None else bronze.where(ts.isNotNull())
    start = -1 if mark is None else int(mark)
    batch = silver_posts(new).withColumn("_from_mark", F.lit(start).cast("long"))
    top = new.agg(F.max(ts)).collect()[0][0]
    if top is None:
        return mark
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_from_mark")
        .parquet(silver_path)
    )
    spark.createDataFrame([(int(top),)], "mark long").write.mode("append").parquet(state_path)
    return int(top)


def read_incremental_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver posts written by incremental refreshes, without the batch column."""
    return spark.read.parquet(silver_path).drop("_from_mark")


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
CURRENT_CTE = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(_ts AS BIGINT) DESC NULLS LAST,
              CASE __usr_opType WHEN 'delete' THEN 3 WHEN 'replace' THEN 2 WHEN 'create' THEN 1 ELSE 0 END DESC) AS rn,
              count(DISTINCT _etag) OVER (PARTITION BY id) AS versions
    FROM bronze_posts)
  WHERE rn = 1 AND __usr_opType <> 'delete')
"""

MEDIA_BY_TYPE_SQL = f"""
WITH {CURRENT_CTE}
SELECT results.media AS media, count(*) AS documents, avg(results.likes) AS avg_likes,
       avg(results.video_viewers_count) AS avg_viewers,
       avg(coalesce(len(results.comments), 0)) AS avg_comments
FROM cur WHERE results IS NOT NULL GROUP BY 1
"""

BRONZE_QUALITY_REPORT_SQL = r"""
WITH c AS (SELECT unnest(results.comments) AS e FROM bronze_posts),
h AS (SELECT unnest(results.hashtags) AS t FROM bronze_posts)
SELECT 'null_results' AS "check", count(*) FILTER (WHERE results IS NULL) AS failures FROM bronze_posts
UNION ALL SELECT 'id_mismatch', count(*) FILTER (WHERE results.id IS NULL OR results.id <> id) FROM bronze_posts
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE results IS NOT NULL AND results.date IS NULL) FROM bronze_posts
UNION ALL SELECT 'bad_comment_date', count(*) FILTER (WHERE e.date IS NOT NULL AND NOT (
    regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(e.date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) FROM c
UNION ALL SELECT 'null_hashtag', count(*) FILTER (WHERE t IS NULL) FROM h
UNION ALL SELECT 'empty_media_url', count(*) FILTER (WHERE results.media_url = '') FROM bronze_posts
UNION ALL SELECT 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_posts)) FROM bronze_posts
"""


# ---------------------------------------------------------------------------
# Current silver posts and like growth across stored versions.
# ---------------------------------------------------------------------------


def silver_posts_current(bronze: DataFrame) -> DataFrame:
    """Silver post columns over the current version of each document only:
    one row per live document, where silver posts keep every change row."""
    r = F.col("results")
    # Only the flat fields: comment arrays are neither read nor shuffled.
    fields = ("id", "date", "media", "media_url", "video_viewers_count", "caption", "likes", "post_comments", "ingestion_date")
    slim = F.when(r.isNotNull(), F.struct(*[r[f].alias(f) for f in fields]))
    return silver_posts(current_versions(bronze, slim).where(F.col("results").isNotNull()))


def silver_posts_current_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver posts built from the current document versions."""
    return silver_posts_current(inputs(spark, folder).table("bronze_posts"))


def like_growth(bronze: DataFrame) -> DataFrame:
    """Likes gained between consecutive stored versions of each document.

    Versions are the distinct ``_etag`` rows with results, deletions aside, ordered by store
    time; a document's versions are few, so the per-document window is small.
    """
    versions = (
        bronze.where(F.col("results").isNotNull() & ~F.col("__usr_opType").eqNullSafe("delete"))
        .select("id", "_etag", F.col("_ts").try_cast("long").alias("ts"),
                F.col("results.likes").alias("likes"))
        .dropDuplicates(["_etag"])
        .where(F.col("ts").isNotNull())
    )
    w = Window.partitionBy("id").orderBy("ts", "_etag")
    prev_ts, prev_likes = F.lag("ts").over(w), F.lag("likes").over(w)
    step = versions.select(
        "id", F.col("ts").alias("version_ts"), prev_ts.alias("prev_ts"), "likes",
        prev_likes.alias("prev_likes"),
    ).where(F.col("prev_ts").isNotNull())
    delta = F.col("likes") - F.col("prev_likes")
    hours = (F.col("version_ts") - F.col("prev_ts")) / 3600.0
    return step.select(
        "id", "version_ts", "prev_ts", "likes", "prev_likes", delta.alias("delta"),
        F.when(hours > 0, delta / hours).alias("likes_per_hour"),
    )


def like_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Likes gained per hour between stored versions of each post document."""
    return like_growth(inputs(spark, folder).table("bronze_posts"))


SILVER_POSTS_CURRENT_SQL = f"""
WITH {CURRENT_CTE}
SELECT results.id AS id,
       strftime(make_timestamp(results.date * 1000000), '%Y-%m-%d %H:%M:%S') AS created_date,
       results.media AS media, results.media_url AS media_url,
       results.video_viewers_count AS video_viewers_count, results.caption AS caption,
       results.likes AS likes, results.post_comments AS post_comments,
       results.ingestion_date AS ingestion_date
FROM cur WHERE results IS NOT NULL
"""

LIKE_GROWTH_SQL = """
WITH v AS (SELECT DISTINCT ON (_etag) id, _etag, TRY_CAST(_ts AS BIGINT) AS ts, results.likes AS likes
           FROM bronze_posts WHERE results IS NOT NULL AND __usr_opType IS DISTINCT FROM 'delete'),
s AS (SELECT id, ts AS version_ts, lag(ts) OVER w AS prev_ts, likes, lag(likes) OVER w AS prev_likes
      FROM v WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts, _etag))
SELECT id, version_ts, prev_ts, likes, prev_likes, likes - prev_likes AS delta,
       CASE WHEN version_ts > prev_ts THEN (likes - prev_likes) / ((version_ts - prev_ts) / 3600.0) END
         AS likes_per_hour
FROM s WHERE prev_ts IS NOT NULL
"""
