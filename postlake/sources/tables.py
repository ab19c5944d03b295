"""Reading the input tables and the lake's layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.schemas import TABLE_SCHEMAS
from postlake.versions import read_version


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema, so a scan reads exactly
    the columns a plan uses and files with extra columns still load.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_layer(
    spark: SparkSession,
    root: str,
    layer: str,
    name: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The current rows of ``<root>/bronze`` or ``<root>/<layer>/<name>``."""
    path = f"{root.rstrip('/')}/{layer}" + (f"/{name}" if name else "")
    return read_version(spark, path) if fmt == "parquet" else spark.read.format(fmt).load(path)
