"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.session import checkpoint_root
from postlake.sources.tables import table_path

#: Bytes of rows that Python code gets at once, so that long texts come in smaller groups.
GROUP_BYTES = 8_000_000


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def without(df: DataFrame, names: list[str]) -> list[Column]:
    """The columns of ``df`` except those called like one of ``names`` (in any case)."""
    taken = {n.lower() for n in names}
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in taken]


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """``df`` with columns that Python computes from Arrow batches.

    ``start`` runs once in each task and returns the function that turns a
    batch into the new columns, in the order of ``schema``.  An input column
    named like a new one is replaced.  Texts are grouped so that one call sees
    about ``group_bytes`` bytes, whatever their lengths.
    """
    spark = df.sparkSession
    added = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in names]
    result = T.StructType([df.schema[i] for i in kept] + list(added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            size = max(1, min(batch.num_rows, batch.num_rows * group_bytes // max(1, batch.nbytes)))
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                arrays = [part.column(i) for i in kept] + compute(part)
                yield pa.RecordBatch.from_arrays(arrays, names=result.names)

    # Spark looks the input's columns up by name, which fails for names with dots.
    plain = df.toDF(*(c if c.isidentifier() else f"column_{i}" for i, c in enumerate(df.columns)))
    return plain.mapInArrow(run, result)
