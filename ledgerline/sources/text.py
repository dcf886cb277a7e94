"""Text files as records: one record per line.

Lines are separated by '\n' only; a '\r' stays in the line.  This is the
file form of typing lines into a console producer: each line becomes one
record value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: (file, value).

    Spark splits large files across tasks; lines keep no numbers here (use
    ``plans.words.text_lines`` on a table of whole texts for numbered lines).
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), "value"
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as they arrive in a folder, as a stream: (file, value)."""
    return spark.readStream.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), "value"
    )
