"""From a scraper's output folders to published reports, in one job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.plans.ingest import land_bronze, load_documents_skipping, normalize_raw_files, quarantine, stored_documents
from postlake.plans.refresh import refresh_lake, refuse_taken_names
from postlake.session import use_utc
from postlake.sinks.layers import replace_layer
from postlake.sinks.media import read_media_store, sync_media
from postlake.sources.files import read_json_documents, read_media_files
from postlake.sources.tables import read_layer

#: What names a row of each report, and its figure.
REPORT_ITEMS = {
    "hashtag_rank": ("hashtags", "count"),
    "mention_rank": ("mentions", "count"),
    "most_liked_post": ("id", "likes"),
    "comments_of_most_commented_post": ("comment_id", "post_likes"),
}


def scrape_folder_to_reports(
    spark: SparkSession, posts_folder: str, media_folder: str, root: str, database: str, force: bool = False
) -> None:
    """Load the files of a scrape into the lake under ``root`` and publish the reports.

    Files of ``posts_folder`` that are no post documents are listed in the lake's
    ``quarantine`` table.  Documents go to ``store`` and photos and videos to
    ``objects``, both only if they aren't there yet.  Bronze, silver and gold are
    rebuilt from the store and published in ``database``, which is created if missing.

    If one of the reports exists there, the job fails before it writes anything,
    unless ``force`` is set.  A forced rerun gives the same tables.
    """
    use_utc(spark)
    refuse_taken_names(spark, database, force)
    raw = read_json_documents(spark, posts_folder, suffix="")
    replace_layer(quarantine(raw), root, "quarantine")
    load_documents_skipping(normalize_raw_files(raw, mode="skip"), f"{root}/store")
    sync_media(read_media_files(spark, media_folder), f"{root}/objects")
    land_bronze(stored_documents(spark, f"{root}/store"), root)
    refresh_lake(spark, root, database, force, bronze=read_layer(spark, root, "bronze"))


def published_items(spark: SparkSession, root: str, database: str) -> DataFrame:
    """``source, item, value``: every row of the published reports, and every media object with its length."""
    media = read_media_store(spark, f"{root}/objects")
    parts = [(table, spark.table(f"`{database}`.`{table}`"), *columns) for table, columns in REPORT_ITEMS.items()]
    rows = [
        df.select(F.lit(source).alias("source"), F.col(item).alias("item"), F.col(value).cast("long").alias("value"))
        for source, df, item, value in [*parts, ("media", media, "key", "length")]
    ]
    return reduce(DataFrame.unionByName, rows)
