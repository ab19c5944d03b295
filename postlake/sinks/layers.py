"""Replacing the rows of a lake table.

Parquet tables are versioned (``postlake.versions``): the new rows count from the
moment that all are written, and a write that fails leaves the old ones.  Other
formats, such as Delta, bring their own transactions.  Parquet accepts any schema,
so ``overwrite_layer`` compares names and types itself and refuses a change;
``replace_layer`` replaces rows and schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlake.session import fresh_dir
from postlake.versions import has_rows_stored, read_version, replace_rows


class SchemaChangeError(ValueError):
    """The new rows do not have the stored table's schema."""


def layer_path(root: str, layer: str, name: str | None = None) -> str:
    return f"{root.rstrip('/')}/{layer}" + (f"/{name}" if name else "")


def _shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    Spark then knows its size, and broadcasts it in a join only if it is small.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_layer(
    df: DataFrame, root: str, layer: str, name: str | None = None, fmt: str = "parquet"
) -> str:
    """Replace a table's rows, refusing a schema that differs from the stored one.

    Returns the folder that holds the new rows.
    """
    path, spark = layer_path(root, layer, name), df.sparkSession
    if fmt == "parquet" and has_rows_stored(spark, path):
        stored = read_version(spark, path).schema
        if _shape(stored) != _shape(df.schema):
            raise SchemaChangeError(f"{path}: stored schema {_shape(stored)} differs from {_shape(df.schema)}")
    return _replace(df, path, fmt)


def replace_layer(
    df: DataFrame, root: str, layer: str, name: str | None = None, fmt: str = "parquet"
) -> str:
    """Replace a table's rows and schema; returns the folder that holds the new rows."""
    return _replace(df, layer_path(root, layer, name), fmt, overwriteSchema="true")


def _replace(df: DataFrame, path: str, fmt: str, **options: str) -> str:
    if fmt == "parquet":
        return replace_rows(df, path)
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return path
