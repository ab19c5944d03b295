"""Shared plumbing of the job functions."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlake.session import DATABASE_CONF, FORCE_CONF, fresh_dir, lake_root, use_utc
from postlake.sources.tables import read_table


@dataclass
class Run:
    """One run of a job: the session, the input folder and a fresh lake root."""

    spark: SparkSession
    folder: str
    root: str
    database: str
    force: bool = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def shared(self, purpose: str) -> str:
        """A stable folder under the lake root that every run writes to, for
        outputs addressed by name (reruns replace same-named files)."""
        return f"{lake_root(self.spark)}/{purpose}"


def start(spark: SparkSession, folder: str, purpose: str = "lake") -> Run:
    """Pin UTC and allocate a fresh lake root for a run.

    Reports are published to the database that ``postlake.database`` names, or
    else to a new one.  ``postlake.force`` allows replacing tables there.
    """
    use_utc(spark)
    root = fresh_dir(spark, purpose)
    database = spark.conf.get(DATABASE_CONF, None) or "postlake_" + uuid.uuid4().hex[:12]
    force = spark.conf.get(FORCE_CONF, "false").lower() == "true"
    return Run(spark, folder, root, database, force)


def inputs(spark: SparkSession, folder: str) -> Run:
    """Pin UTC for a read-only job; no lake root is allocated."""
    use_utc(spark)
    return Run(spark, folder, "", "")
