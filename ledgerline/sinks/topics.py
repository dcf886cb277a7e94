"""Where published records go: a folder of Parquet files, or any format Spark can write."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class TopicTarget:
    """A data source format and its options, such as ``TopicTarget("kafka", {"topic": "votes", ...})``."""

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def as_target(target: str | TopicTarget) -> TopicTarget:
    """A folder path as the Parquet target it names."""
    return TopicTarget(options={"path": target}) if isinstance(target, str) else target


def append_stream(rows: DataFrame, target: str | TopicTarget) -> DataStreamWriter:
    """A writer that appends a stream of records to ``target``."""
    to = as_target(target)
    return rows.writeStream.outputMode("append").format(to.format).options(**to.options)


def append_records(rows: DataFrame, target: str | TopicTarget) -> None:
    """Append records to ``target``."""
    to = as_target(target)
    rows.write.mode("append").format(to.format).options(**to.options).save()


def publish_records(rows: DataFrame, target: str | TopicTarget | None) -> DataFrame:
    """``rows``, which are appended to ``target`` if there is one."""
    if target is not None:
        append_records(rows, target)
    return rows
