"""Writing job results as Parquet tables and topic dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame, path: str, sort_by: list[str] | None = None, partition_by: list[str] | None = None
) -> None:
    """Write a result table to a new folder (never over an existing one).

    ``partition_by`` splits the folder by column values (each task writes
    its own files per value, no shuffle), so readers can prune by them.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write a result, then serve it from the written table.

    Reading the written copy cuts the lineage, so later actions on the
    result never recompute the job.
    """
    write_table(df, path, sort_by)
    return spark.read.parquet(path)
