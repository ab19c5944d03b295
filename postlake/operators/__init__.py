"""Reusable DataFrame operators built from Spark's own primitives."""

from postlake.operators.ranking import rank_within, rows_at_max, top_with_ties
from postlake.operators.latest import first_and_last, latest_per_key

__all__ = [
    "first_and_last",
    "latest_per_key",
    "rank_within",
    "rows_at_max",
    "top_with_ties",
]
