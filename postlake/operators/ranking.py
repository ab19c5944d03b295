"""Winners and top-k with ties.

``rows_at_max`` keeps every row tied for the largest value.  Instead of an
unpartitioned ``rank()`` window (which sends the whole table to one task and
sorts it), it takes the maximum with a partial/final aggregate and keeps the
rows equal to it with a null-safe equality against that single value, which is
broadcast: it is always exactly one row.  Ties are unbounded, so nothing about
the winners themselves is ever broadcast or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the largest non-null value.

    If every value is null, every row wins; empty input gives no rows.
    """
    top = df.agg(F.max(col).alias("_top"))
    return (
        df.join(F.broadcast(top), F.col(col).eqNullSafe(F.col("_top")), "inner")
        .drop("_top")
    )


def rank_within(partition_cols: list[str], order: Column) -> Column:
    """``1 + number of rows of the same partition strictly ahead`` in ``order``."""
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(order))


def top_with_ties(
    df: DataFrame, partition_cols: list[str], value_col: str, k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank by descending ``value_col`` within the partition is <= k.

    ``rank <= k`` right after ``rank()`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so even a partition key holding a
    large share of the rows ships only its local leaders.
    """
    ranked = df.withColumn(
        rank_name, rank_within(partition_cols, F.col(value_col).desc()).cast("int")
    )
    return ranked.where(F.col(rank_name) <= k)
