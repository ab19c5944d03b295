"""Iterative graph algorithms over edge DataFrames.

Both run as a loop of DataFrame joins and aggregates; each round's result is
written with ``checkpoint()`` to the shared checkpoint folder, which cuts the
lineage and makes a lost executor cost one round, not the whole history.  The
loop stops on convergence, measured by one small aggregate per round; only
that scalar goes to the driver.

* Connected components: alternating large-star and small-star rounds, which
  turn every component into a star around its smallest node.
* PageRank: power iteration with dangling mass spread evenly, until the L1
  change between rounds falls below a tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops dropped (repeats are harmless:
    each step takes minima and deduplicates its output)."""
    return (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of each node to the smallest node of its
    closed neighbourhood."""
    und = _undirected(edges)
    low = und.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    return (
        und.join(low, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    und = _undirected(edges)
    smaller = und.where(F.col("dst") < F.col("src"))
    low = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    members = smaller.select("src", F.col("dst").alias("v")).unionByName(
        smaller.select("src", F.col("src").alias("v"))
    )
    return (
        members.join(low, "src")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` where component is the smallest node name
    (code-point order) of the node's connected component.

    ``edges`` has columns ``src, dst`` (undirected); ``nodes`` (column
    ``node``) adds isolated nodes.  Alternates the large-star and small-star
    steps (Kiveris et al., 2014) until every component is a star around its
    smallest node: each node then has one edge, to a node with none.  The
    number of rounds grows with the logarithm of component size, not with
    the graph's diameter.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = _undirected(edges).where(F.col("src") > F.col("dst")).distinct().checkpoint()
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        # Converged when every node has at most one edge and no edge ends at a
        # node that has one itself: one aggregate per node answers both.
        roles = (
            current.select("src", F.lit(1).alias("out"), F.lit(0).alias("inn"))
            .unionByName(current.select(F.col("dst").alias("src"), F.lit(0).alias("out"),
                                        F.lit(1).alias("inn")))
            .groupBy("src")
            .agg(F.sum("out").alias("out"), F.max("inn").alias("inn"))
        )
        unsettled = roles.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0)))
        if unsettled.limit(1).count() == 0:
            break
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("label"))
    known = labels.unionByName(roots)
    if nodes is not None:
        alone = nodes.select("node").distinct().join(known.select("node"), "node", "left_anti")
        known = known.unionByName(alone.select("node", F.col("node").alias("label")))
    return known.distinct().select("node", F.col("label").alias("component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Adds ``size``: the number of nodes sharing the component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    checkpoint_every: int = 1,
) -> DataFrame:
    """``(node, rank)`` for a weighted directed graph ``src, dst, weight``.

    rank(v) = (1 - d)/N + d * (sum_u rank(u) * w(u,v) / W(u) + D/N), where W(u)
    is u's total out-weight and D the rank held by nodes without out-edges.
    Iterates from the uniform vector until the L1 change is below ``tol``.
    Every ``checkpoint_every`` rounds the ranks are checkpointed (other rounds
    are cached).  Checkpointing every round is the default: it keeps each
    round's plan small, which is faster than caching, and bounds what a lost
    executor replays to one round.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
              "node", "left")
        .select("node", F.col("has_out").isNotNull().alias("has_out"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
    rounds = 0
    while True:
        rounds += 1
        flow = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        # The new rank is computed beside the old one, so the change between
        # rounds needs no second join.
        new = (
            ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left")
            .select(
                "node", "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("previous"),
            )
        )
        new = new.checkpoint() if rounds % checkpoint_every == 0 else new.cache()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("previous"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).collect()[0]
        if ranks.is_cached:
            ranks.unpersist()
        ranks = new.drop("previous")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    result = ranks.select("node", "rank").checkpoint()
    if ranks.is_cached:
        ranks.unpersist()
    return result
