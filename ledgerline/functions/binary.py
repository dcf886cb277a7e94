"""Fixed-width big-endian integers in binary columns, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def long_to_bytes(col: Column | str) -> Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"))


def bytes_to_long(col: Column | str) -> Column:
    """Exactly 8 bytes read as a big-endian signed bigint; otherwise null."""
    c = _c(col)
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


def int_to_bytes(col: Column | str) -> Column:
    """An int as 4 bytes, big-endian two's complement."""
    masked = _c(col).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def bytes_to_int(col: Column | str) -> Column:
    """Exactly 4 bytes read as a big-endian signed int; otherwise null."""
    c = _c(col)
    unsigned = F.conv(F.hex(c), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned)
    return F.when(F.length(c) == 4, signed.cast("int"))


def decimal_long(col: Column | str) -> Column:
    """Text that is exactly a base-10 64-bit integer (optional leading '-'), else null."""
    c = _c(col)
    return F.when(c.rlike("\\A-?[0-9]+\\z"), c.try_cast("bigint"))
