"""Reading a relational table in parallel key ranges.

A database table is read as ``num_partitions`` range queries on a numeric
key (``WHERE key >= a AND key < b``), one per Spark task; the first range
also takes rows whose key is null.  ``read_jdbc_ranges`` does this against a
JDBC URL.  ``read_parquet_ranges`` applies the same ranges to a Parquet
export of the table, each range a scan with the range pushed into the
Parquet reader; it serves where the table is delivered as files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_ranges(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """Predicates splitting [lower, upper] into ranges that cover every key.

    The first range is open below and takes null keys; the last is open
    above, so keys outside the bounds are still read exactly once.
    """
    n = max(1, min(num_partitions, upper - lower + 1))
    step = (upper - lower + 1) / n
    cuts = [lower + int(round(step * i)) for i in range(1, n)]
    preds = []
    for i in range(n):
        lo = cuts[i - 1] if i > 0 else None
        hi = cuts[i] if i < n - 1 else None
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if hi is not None:
            parts.append(f"{column} < {hi}")
        pred = " AND ".join(parts) if parts else "1 = 1"
        if lo is None:
            pred = f"({pred} OR {column} IS NULL)"
        preds.append(pred)
    return preds


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table over JDBC as one range query per partition."""
    return spark.read.jdbc(
        url, table, predicates=key_ranges(column, lower, upper, num_partitions), properties=properties or {}
    )


def key_bounds(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Smallest and largest key (one aggregate row), or None for an empty table."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row.lo is None:
        return None
    return int(row.lo), int(row.hi)


def read_parquet_ranges(spark: SparkSession, path: str, column: str, num_partitions: int) -> DataFrame:
    """Read a Parquet table as range scans on ``column``, unioned."""
    base = spark.read.parquet(path)
    bounds = key_bounds(base, column)
    if bounds is None:
        return base
    scans = [base.where(p) for p in key_ranges(column, bounds[0], bounds[1], num_partitions)]
    return reduce(DataFrame.unionByName, scans)


def jdbc_key_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None
) -> tuple[int, int] | None:
    """Smallest and largest key of a database table, asked of the database itself."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=properties or {}
    ).first()
    if bounds is None or bounds.lo is None:
        return None
    return int(bounds.lo), int(bounds.hi)


def read_table_in_ranges(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int, properties: dict | None = None
) -> DataFrame:
    """Read a whole database table as ``num_partitions`` key-range queries run in parallel."""
    bounds = jdbc_key_bounds(spark, url, table, column, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return read_jdbc_ranges(spark, url, table, column, bounds[0], bounds[1], num_partitions, properties)
