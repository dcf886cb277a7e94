"""Time expressions that do not depend on the session time zone.

Epoch arithmetic is done on integers (``unix_micros``), so an hour, a day or
a five-minute window is the same on every cluster whatever its zone setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _floor_div(x: Column, d: int) -> Column:
    return (x - F.pmod(x, F.lit(d))).cast("bigint") / F.lit(d)


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, microseconds rounded down."""
    return _floor_div(F.unix_micros(_c(ts)), MICROS_PER_MS).cast("bigint")


def floor_time(ts: Column | str, seconds: int) -> Column:
    """A timestamp rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    us = seconds * 1_000_000
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros((micros - F.pmod(micros, F.lit(us))).cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_c(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_datetime(epoch_ms: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds as a local date-time (timestamp_ntz) in ``zone``."""
    ms = _c(epoch_ms).cast("bigint")
    utc_wall = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if zone == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
