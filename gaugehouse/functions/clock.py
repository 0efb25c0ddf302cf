"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Plant timestamps are naive. Most Spark date functions first convert such values to the session time zone, which
shifts any that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal so that comparisons can be pushed down to the Parquet scan."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch. Exact for any year."""
    return elapsed_micros(F.expr(_EPOCH), ts)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `to_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * _to_column(micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("bigint")


def floor_micros(micros: Column | str, interval: timedelta) -> Column:
    """Round microseconds down to a multiple of ``interval``."""
    return _to_column(micros) - F.pmod(
        _to_column(micros), F.lit(duration_micros(interval))
    )


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its ``interval``-sized bucket."""
    return _to_column(ts) - F.expr("INTERVAL '0.000001' SECOND") * F.pmod(
        to_micros(ts), F.lit(duration_micros(interval))
    )


def day_of(ts: Column | str) -> Column:
    return _to_column(ts).cast("date")


def iso_date(ts: Column | str) -> Column:
    return day_of(ts).cast("string")


def iso_seconds(ts: Column | str) -> Column:
    """A time as ``2024-12-31T07:32:54``, with the fraction dropped."""
    return F.translate(
        F.substring_index(_to_column(ts).cast("string"), ".", 1), " ", "T"
    )


def in_time_range(
    ts: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether ``start <= ts < end``. A bound of ``None`` leaves that side unbounded."""
    at_or_after_start = (
        F.lit(True) if start is None else _to_column(ts) >= timestamp_ntz_lit(start)
    )
    before_end = F.lit(True) if end is None else _to_column(ts) < timestamp_ntz_lit(end)
    return at_or_after_start & before_end


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
