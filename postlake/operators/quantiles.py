"""Exact quantiles per group without gathering a group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer, so an account with a large share of the rows lands in a single task.
Here the work is spread by value:

1. occurrences are counted per (group, value), a partial/final aggregate;
2. the counts are range-partitioned by (group, value), so a hot group's
   values span several partitions, and each partition computes running counts
   for its slice of each group;
3. per (partition, group) totals, one row each, give every slice the number of
   the group's values that precede it;
4. the value at rank r is the smallest value whose running count exceeds r.

Quantile q interpolates linearly between the values at ranks floor(h) and
ceil(h), h = (n - 1) q, with the same arithmetic as Spark's ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import checkpoint_root


def exact_quantiles(
    df: DataFrame, key: str, value: str, qs: list[float], partitions: int | None = None
) -> DataFrame:
    """Per ``key``: ``n``, ``max_value`` and one column ``q<i>`` per quantile
    (i = position in ``qs``), over the non-null values of ``value``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .repartitionByRange(parts, key, value)
        .withColumn("_slice", F.spark_partition_id())
        # Range bounds are sampled anew whenever the plan runs again; both uses
        # below need the same slices.
        .checkpoint()
    )
    running = counts.withColumn(
        "_local",
        F.sum("_c").over(
            Window.partitionBy("_slice", key).orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    slices = counts.groupBy("_slice", key).agg(F.sum("_c").alias("_t"))
    slices = slices.withColumn(
        "_before",
        F.coalesce(
            F.sum("_t").over(
                Window.partitionBy(key).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).withColumn("_n", F.sum("_t").over(Window.partitionBy(key)))
    ranked = running.join(slices.drop("_t"), ["_slice", key]).withColumn(
        "_cum", F.col("_before") + F.col("_local")
    )
    aggs = [F.first("_n").alias("n"), F.max(value).alias("max_value")]
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        aggs.append(F.min(F.when(F.col("_cum") > F.floor(pos), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("_cum") > F.ceil(pos), F.col(value))).alias(f"_hi{i}"))
    out = ranked.groupBy(key).agg(*aggs)
    cols = [key, F.col("n").cast("long").alias("n"), "max_value"]
    for i, q in enumerate(qs):
        pos = (F.col("n") - 1) * F.lit(float(q))
        lower, higher = F.floor(pos), F.ceil(pos)
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        cols.append(
            F.when(lower == higher, lo)
            .otherwise((higher - pos) * lo + (pos - lower) * hi)
            .alias(f"q{i}")
        )
    return out.select(*cols)
