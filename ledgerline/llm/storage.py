"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import run_folder


def saved(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written as Parquet to a fresh folder under ``spark.checkpoint.dir``, and read from there.

    Later steps read the written rows instead of computing them again, and
    survive the loss of any executor.  The folder stays until retention
    removes it.
    """
    spark = rows.sparkSession
    path = run_folder(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def unused(name: str, rows: DataFrame) -> str:
    """``name``, behind as many underscores as it takes to differ from all columns of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
