"""Collapsing repeated observations of a key to one current row.

All of these are aggregates (``min``/``max``/``max_by``), which combine
partially on the map side, so a key that holds a large share of the rows is
reduced before any shuffle instead of being sorted in one task by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: list[str], order: Column | str, value_cols: list[str] | None = None
) -> DataFrame:
    """One row per key with the values of the row that is largest in ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    values = value_cols or [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def first_and_last(
    df: DataFrame,
    keys: list[str],
    seq_col: str,
    value_cols: list[str],
    count_name: str | None = None,
) -> DataFrame:
    """Per key: the smallest ``seq_col`` (first position) and the values of the
    row with the largest ``seq_col`` (last value), optionally the row count."""
    aggs = [
        F.min(seq_col).alias("first_" + seq_col),
        F.max_by(F.struct(*value_cols), F.col(seq_col)).alias("_v"),
    ]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, "first_" + seq_col, *[F.col("_v")[c].alias(c) for c in value_cols]]
    if count_name:
        cols.append(count_name)
    return out.select(*cols)
