"""Session settings and shared storage locations for postlake jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "postlake.lake.root"
CHECKPOINT_ROOT_CONF = "postlake.checkpoint.root"
DATABASE_CONF = "postlake.database"
FORCE_CONF = "postlake.force"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Post epochs, comment times and report strings are all defined in UTC, so
    every job builds its plan under a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared, fault-tolerant store).  When it is
    unset and Spark runs in local mode, a fresh local folder is created and
    registered as the context's checkpoint folder, which is what tests and
    single-machine runs want.  ``spark.checkpoint.dir`` itself cannot change
    at runtime, so the chosen folder is remembered under ``postlake.checkpoint.root``.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get(CHECKPOINT_ROOT_CONF, None)
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster"
                )
            root = tempfile.mkdtemp(prefix="postlake-ckpt-")
        spark.conf.set(CHECKPOINT_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root of the lake that jobs write to.

    ``postlake.lake.root`` wins when set; otherwise the lake lives under the
    shared checkpoint folder.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/postlake-lake"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a percent-encoded URI of the file system that Spark's own readers and writers use for it."""
    filesystem, found = located(spark, path)
    return re.sub("^file:/+", "file:///", filesystem.makeQualified(found).toUri().toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, found = located(spark, path)
    return filesystem.exists(found)


def is_directory(spark: SparkSession, path: str) -> bool:
    filesystem, found = located(spark, path)
    return filesystem.exists(found) and filesystem.getFileStatus(found).isDirectory()
