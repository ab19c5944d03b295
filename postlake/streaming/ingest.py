"""Continuous ingest of raw post files as they land in a folder.

A file stream (each file read whole) feeds a ``foreachBatch`` function that
normalizes the batch's files in skip mode, appends their documents to bronze
with the file path, and lists the files that yield no document in the
quarantine.  Both writes go to the batch's own partition with dynamic
partition overwrite, so a replayed batch rewrites rather than duplicates, and
the stream's checkpoint records which files were consumed: across any number
of stops and restarts every file is processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from postlake.plans.ingest import DOC_NAMES, normalize_raw_files, quarantine
from postlake.schemas import FLAT_DOCUMENT
from postlake.sources.files import file_path
from postlake.streaming.sinks import appended_rows, batch_log_writer

LISTING = "spark.sql.sources.parallelPartitionDiscovery"

_QUARANTINE = StructType([StructField("path", StringType()), StructField("reason", StringType())])
_BRONZE_ROWS = StructType([StructField("path", StringType())] + list(FLAT_DOCUMENT.fields))


def read_raw_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream ``(path, json)``: every file landing in ``folder`` (recursively), read whole.

    Spark looks up the files of each micro-batch anew, by default with a task for each
    of them.  From here on, the session looks up to a thousand files up without tasks,
    and more with as many tasks as there are cores.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(f"{LISTING}.threshold", max(1000, int(spark.conf.get(f"{LISTING}.threshold"))))
    spark.conf.set(f"{LISTING}.parallelism", min(cores, int(spark.conf.get(f"{LISTING}.parallelism"))))
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder, wholetext=True).select(
        file_path().alias("path"), F.col("value").alias("json")
    )


def relative_paths(df: DataFrame, folder: str) -> DataFrame:
    """File URIs made relative to ``folder`` (as the folder's own listing names them)."""
    root = folder.rstrip("/")
    prefix = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    local = root[len("file:"):].lstrip("/") if root.startswith("file:") else root.lstrip("/")
    return df.withColumn("path", F.regexp_replace(prefix, f"^/?{_escape(local)}/", ""))


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def raw_file_router(bronze_path: str, quarantine_path: str, base: str, folder: str):
    """``foreachBatch`` function normalizing one batch of landed files."""

    def route(batch: DataFrame, batch_id: int) -> None:
        files = relative_paths(batch, folder)
        docs = normalize_raw_files(files, base=base, mode="skip").select("path", *DOC_NAMES)
        batch_log_writer(bronze_path)(docs, batch_id)
        batch_log_writer(quarantine_path)(quarantine(files), batch_id)

    return route


def ingest_raw_files(
    files: DataFrame,
    folder: str,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    base: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the continuous ingest of the file stream ``files`` landing in ``folder``."""
    return (
        files.writeStream.foreachBatch(raw_file_router(bronze_path, quarantine_path, base, folder))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingested_documents(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows appended by the ingest: ``path`` plus the document columns."""
    return appended_rows(spark, bronze_path, _BRONZE_ROWS)


def quarantined_files(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return appended_rows(spark, quarantine_path, _QUARANTINE)
