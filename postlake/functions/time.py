"""Time conversions used by the lake.

Post times travel as epoch seconds, comment times as ``yyyy-MM-dd HH:mm:ss``
text, and scrape runs as text with an optional fraction.  Everything is UTC; the
arithmetic is done on zone-less timestamps, so results do not depend on the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"
MICRO_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DAY_PATTERN = "yyyyMMdd"

_SECOND_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_SNAPSHOT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the timestamp range.
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


def epoch_to_ntz(c) -> Column:
    """Epoch seconds (number or numeric text) to a zone-less UTC timestamp.

    Values outside the timestamp range give null instead of failing the job.
    """
    secs = _col(c).try_cast("long")
    in_range = secs.between(F.lit(_MIN_EPOCH), F.lit(_MAX_EPOCH))
    return F.when(in_range, F.timestamp_add("SECOND", secs, _epoch()))


def ntz_to_epoch(c) -> Column:
    """A zone-less UTC timestamp to whole epoch seconds."""
    return F.timestamp_diff("SECOND", _epoch(), _col(c))


def epoch_to_text(c) -> Column:
    """Epoch seconds to ``yyyy-MM-dd HH:mm:ss`` text in UTC; null stays null."""
    return F.date_format(epoch_to_ntz(c), SECOND_PATTERN)


def parse_second_text(c) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp, else null.

    ``bad``, an empty string, ``2024-02-30 00:00:00``, single-digit fields and
    values with a fraction or an offset all give null instead of failing.
    """
    text = _col(c)
    return F.when(text.rlike(_SECOND_SHAPE), text.try_cast("timestamp_ntz"))


def parse_comment_time(c) -> Column:
    """Comment time text read as UTC, as a ``timestamp``; null if malformed."""
    return F.timestamp_seconds(ntz_to_epoch(parse_second_text(c)))


def ts_to_text(c) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` (session zone; UTC in jobs)."""
    return F.date_format(_col(c), SECOND_PATTERN)


def local_to_epoch(c, zone: str = "UTC") -> Column:
    """Zone-less local time in ``zone`` to whole epoch seconds."""
    ts = _col(c)
    if zone != "UTC":
        ts = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    return ntz_to_epoch(ts)


def snapshot_time(c) -> Column:
    """Scrape-run text ``yyyy-MM-dd HH:mm:ss[.f]`` (up to six fraction digits,
    absent meaning zero) to a zone-less timestamp; anything else gives null."""
    text = _col(c)
    return F.when(text.rlike(_SNAPSHOT_SHAPE), text.try_cast("timestamp_ntz"))


def run_time_text(run_ts: str) -> str:
    """A run time as ``yyyy-MM-dd HH:mm:ss.ffffff``, always six fraction digits."""
    from datetime import datetime

    return datetime.fromisoformat(run_ts).strftime("%Y-%m-%d %H:%M:%S.%f")


def run_day(run_ts: str) -> str:
    """A run time's day as ``yyyyMMdd``."""
    from datetime import datetime

    return datetime.fromisoformat(run_ts).strftime("%Y%m%d")
