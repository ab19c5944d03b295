"""Downloaded media: upload into the object store, reconcile with the posts,
and find files stored twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.context import start
from postlake.plans.ingest import document_id, parse_raw_files
from postlake.sinks.layers import stored_copy
from postlake.sources.files import is_media_name


def media_file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def expected_media(parsed: DataFrame) -> DataFrame:
    """Media names the documents point to: ``<id>.jpg`` / ``<id>.mp4``."""
    p = F.col("payload")
    doc_id = document_id(F.col("key"), p)
    def filled(c: Column) -> Column:
        return c.isNotNull() & (c != "")

    names = F.array_compact(F.array(
        F.when(filled(p["picture"]), F.concat(doc_id, F.lit(".jpg"))),
        F.when(filled(p["video"]), F.concat(doc_id, F.lit(".mp4"))),
    ))
    return parsed.select(F.explode(names).alias("name")).distinct()


def media_inventory(raw: DataFrame, media: DataFrame) -> DataFrame:
    """Expected against present media names: missing downloads and orphan files."""
    expected = expected_media(parse_raw_files(raw, "skip")).withColumn("expected", F.lit(True))
    present = media.select(media_file_name(F.col("path")).alias("name")).distinct().withColumn(
        "present", F.lit(True)
    )
    return expected.join(present, "name", "full_outer").select(
        "name",
        F.coalesce("expected", F.lit(False)).alias("expected"),
        F.coalesce("present", F.lit(False)).alias("present"),
    )


def media_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the media raw posts point to with the downloaded files."""
    run = start(spark, folder)
    return media_inventory(run.table("raw_post_files"), run.table("media_files"))


def media_duplicates(media: DataFrame) -> DataFrame:
    """Files stored more than once under different names (identical bytes).

    Files are grouped by SHA-256 and length of their content.  These digests are
    stored first, so the bytes are read once and never shuffled.
    """
    digests = stored_copy(
        media.where(F.length("content") > 0).select(
            "path", F.sha2("content", 256).alias("_h"), F.length("content").alias("_n")
        ),
        "media-digests",
    )
    groups = (
        digests.groupBy("_h", "_n")
        .agg(F.min("path").alias("group_first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    return digests.join(groups, ["_h", "_n"]).select("path", "group_first", "copies")


def media_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Media files whose bytes are stored more than once."""
    run = start(spark, folder)
    return media_duplicates(run.table("media_files"))


def upload_media(files: DataFrame, store_path: str) -> str:
    """Store ``.jpg``/``.mp4`` files (case-sensitive) as ``media/<name>``."""
    from postlake.sinks.media import store_media

    named = files.withColumn("name", media_file_name(F.col("path")))
    chosen = named.where(is_media_name(F.col("name")))
    return store_media(chosen, store_path)


def upload_media_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upload the downloaded photos and videos into a new media store."""
    from postlake.sinks.media import read_media_store

    run = start(spark, folder)
    path = upload_media(run.table("media_files"), f"{run.root}/objects")
    return read_media_store(spark, path)
