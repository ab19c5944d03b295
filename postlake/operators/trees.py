"""Roots and depths in forests given by parent links.

Each round every node looks at its farthest known ancestor's own farthest ancestor,
which doubles the distance covered.  A chain of a million links takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.sinks.layers import stored_copy


def tree_roots(links: DataFrame) -> DataFrame:
    """``(node, root, depth)`` for each ``(node, parent)`` of a forest without cycles.

    A root has no link of its own and no row in the result.  Nodes that have
    reached their root take no part in further rounds but as others' ancestors.
    """
    known = links.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    known = stored_copy(known, "tree-links")
    while not known.where("open").isEmpty():
        above = known.select(F.col("node").alias("root"), F.col("root").alias("up"), F.col("depth").alias("more"))
        moved = (
            known.where("open")
            .join(above, "root", "left")
            .select(
                "node",
                F.coalesce("up", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("up").isNotNull().alias("open"),
            )
        )
        known = stored_copy(known.where("not open").unionByName(moved), "tree-links")
    return known.select("node", "root", "depth")
