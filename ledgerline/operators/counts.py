"""Counting over keyed records: all-time counts and counts of a table's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """All-time count per key; rows with a null key are skipped.

    A plain grouped count: Spark adds a partial (map-side) count before the
    shuffle, so a hot key costs one row per task, not one per record.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def regroup_count(
    table: DataFrame, group: Column | str, name: str, keep_zero_from: DataFrame | None = None
) -> DataFrame:
    """Count a table's current rows by a new grouping key.

    ``keep_zero_from`` lists every group ever named (one column, same name as
    the result's key); groups that lost all their rows then show a count of 0,
    as a table that was updated by retractions does.
    """
    g = F.col(group) if isinstance(group, str) else group
    gname = group if isinstance(group, str) else "group"
    counts = table.groupBy(g.alias(gname)).agg(F.count(F.lit(1)).alias(name))
    if keep_zero_from is None:
        return counts
    seen = keep_zero_from.select(F.col(keep_zero_from.columns[0]).alias(gname)).distinct()
    return seen.join(counts, gname, "left").select(gname, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
