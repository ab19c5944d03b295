"""The media object store: binary objects keyed by ``media/<name>``.

The store is a versioned table (``postlake.versions``) that uploads only add to, so an
upload costs the size of what is uploaded, never of the store.  The current object
of a key is the newest one of its latest upload: uploading an existing key replaces
it, and keys not uploaded stay as they were.  Which objects are outdated follows
from their keys alone.  These are normally few, and reading leaves them out without
moving any bytes.  ``compact_media`` rewrites the store without them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.sinks.layers import stored_copy
from postlake.versions import append_rows, commit, latest_version, read_version, write_rows

#: What tells the objects of a key apart, in the order that makes one newer.
AGE = ["_upload", "_modified", "_path", "_row"]
OBJECT = ["key", "length", "content"]


def store_media(files: DataFrame, path: str, prefix: str = "media/") -> str:
    """Upload ``files`` (``name, content``) as objects ``<prefix><name>``.

    Of files that share a name the one with the latest ``modification_time``
    counts, then the one with the largest ``path``, where ``files`` has these
    columns.  The bytes aren't shuffled.  Returns the store path.
    """

    def optional(column: str, kind: str):
        return F.col(column) if column in files.columns else F.lit(None).cast(kind)

    objects = files.select(
        F.concat(F.lit(prefix), F.col("name")).alias("key"),
        F.length("content").cast("long").alias("length"),
        "content",
        F.sha2("content", 256).alias("_digest"),
        F.lit(time.time_ns()).alias("_upload"),
        optional("modification_time", "timestamp").alias("_modified"),
        optional("path", "string").alias("_path"),
        F.monotonically_increasing_id().alias("_row"),
    )
    append_rows(objects, path)
    return path


def _current(store: DataFrame) -> DataFrame:
    """The rows of ``store`` that no newer object of their key replaces."""
    ages = store.select("key", F.struct(*AGE).alias("age"))
    newest = ages.groupBy("key").agg(F.max("age").alias("newest"))
    outdated = ages.join(newest, "key").where("age < newest").select("age._upload", "age._row")
    return store.join(stored_copy(outdated, "outdated-media"), ["_upload", "_row"], "left_anti")


def read_media_store(spark: SparkSession, path: str) -> DataFrame:
    """The current objects as ``(key, length, content)``."""
    return _current(read_version(spark, path)).select(OBJECT)


def sync_media(files: DataFrame, path: str) -> DataFrame:
    """Bring the store up to date with ``files`` (``path, name, modification_time, content``).

    Only new files and those whose bytes changed are written.  Objects without a
    file stay.  Returns ``(key, path, change)`` for each name, where ``change`` is
    ``new``, ``replaced`` or ``unchanged``.  Bytes are compared by their digest, so
    that a second scan reads those of changed files only to write them.
    """
    spark = files.sparkSession
    found = files.groupBy(F.concat(F.lit("media/"), F.col("name")).alias("key")).agg(
        F.max(F.struct("modification_time", "path", F.sha2("content", 256).alias("digest"))).alias("file")
    )
    if latest_version(spark, path).number:
        known = _current(read_version(spark, path)).select("key", F.col("_digest").alias("known"))
    else:
        known = spark.createDataFrame([], "key string, known string")
    change = (
        F.when(F.col("known").isNull(), "new").when(F.col("known") == F.col("file.digest"), "unchanged").otherwise("replaced")
    )
    changes = stored_copy(found.join(known, "key", "left").select("key", "file.path", change.alias("change")), "media-changes")
    written = changes.where("change != 'unchanged'")
    if not written.isEmpty():
        store_media(files.join(written.select("path"), "path", "left_semi"), path)
    return changes


def compact_media(spark: SparkSession, path: str) -> None:
    """Rewrite the store with its current objects only.

    The folders before it then hold nothing in use (``unused_folders``).  If an
    upload ends meanwhile, a ``ConcurrentWriteError`` tells to try again, and the
    store stays as it is.
    """
    before = latest_version(spark, path)
    store = read_version(spark, path, before)
    commit(spark, path, (write_rows(_current(store).select(*OBJECT, "_digest", *AGE), path),), before)
