"""Stable identifiers and document names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_id(*key_cols) -> Column:
    """A UUID-shaped id derived only from the natural key.

    The same key always gives the same id, so reruns and task retries produce
    the same documents and an insert-only load sees the repeats.
    """
    h = F.sha2(F.to_json(F.struct(*[_col(c) for c in key_cols])), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def document_name(*parts) -> Column:
    """``<part1>_<part2>_....json`` from the given text columns."""
    return F.concat(F.concat_ws("_", *[_col(p) for p in parts]), F.lit(".json"))
