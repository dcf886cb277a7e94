"""Health reports over topic dumps: copies, partition profiles, gaps, lateness, rates.

These jobs read all four topic dumps of a folder (feed, text-line, keyword
and vote records) as one union; each works per (topic, partition).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import floor_time
from ledgerline.operators.ordered import DEFAULT_BUCKET_ROWS, bucket_of, with_previous, with_running
from ledgerline.session import table_path
from ledgerline.sources.topics import POSITION, distinct_records, from_position, read_dump

DUMPS = ("feed_records", "line_records", "keyword_records", "vote_records")


def all_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the four topic dumps (copies included)."""
    return reduce(DataFrame.unionByName, [read_dump(spark, table_path(tables_dir, d)) for d in DUMPS])


def topic_scan(spark: SparkSession, tables_dir: str, dump: str = "line_records") -> DataFrame:
    """A topic dump read with the checked record envelope, one row per record."""
    return distinct_records(read_dump(spark, table_path(tables_dir, dump)))


def topic_scan_from(
    spark: SparkSession, tables_dir: str, start: str | Mapping[int, int] = "earliest", dump: str = "line_records"
) -> DataFrame:
    """A topic dump from the beginning, from the end, or from offsets per partition."""
    return from_position(topic_scan(spark, tables_dir, dump), start)


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions (topic, partition, offset) delivered more than once, with the number of copies."""
    return (
        all_dumps(spark, tables_dir)
        .groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and time range.

    Copies do not change min or max, and the record count is a count of
    distinct offsets, so no deduplication shuffle is needed.
    """
    return all_dumps(spark, tables_dir).groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def offset_gaps(spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Missing offset ranges inside each topic partition.

    A partition is one key holding all of its records, so consecutive
    offsets are found per offset bucket and carried across buckets.
    """
    offs = all_dumps(spark, tables_dir).select("topic", "partition", "offset").distinct()
    offs = offs.withColumn("_bucket", bucket_of("offset", bucket_rows))
    prev = with_previous(offs, ["topic", "partition"], ["offset"], "_bucket", ["offset"])
    gaps = prev.where(F.col("prev_exists") & (F.col("offset") > F.col("prev_offset") + 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def late_records(
    spark: SparkSession, tables_dir: str, lateness_ms: int = 3_600_000, bucket_rows: int = DEFAULT_BUCKET_ROWS
) -> DataFrame:
    """Records whose time lags the greatest earlier time of their partition by more than ``lateness_ms``."""
    recs = distinct_records(all_dumps(spark, tables_dir), ["timestamp"]).select(
        "topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("_us")
    )
    recs = recs.withColumn("_bucket", bucket_of("offset", bucket_rows))
    run = with_running(recs, ["topic", "partition"], ["offset"], "_bucket", "_us", "_max_before", how="max", inclusive=False)
    lag_ms = F.floor((F.col("_max_before") - F.col("_us")) / 1000).cast("bigint")
    late = run.where(F.col("_max_before").isNotNull() & ((F.col("_max_before") - F.col("_us")) > lateness_ms * 1000))
    return late.select("topic", "partition", "offset", "timestamp", lag_ms.alias("lateness_ms"))


def topic_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per topic per UTC minute of record time."""
    size = F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))
    # copies are identical, so a record's size can be taken before the deduplication,
    # which then shuffles a few numbers per record instead of its payload
    sized = all_dumps(spark, tables_dir).select(*POSITION, "timestamp", size.alias("size"))
    recs = distinct_records(sized, ["timestamp", "size"])
    return recs.groupBy("topic", floor_time("timestamp", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("size").cast("bigint").alias("bytes")
    )


# ------------------------------------------------------------------ expected results in SQL
# DuckDB SQL over views named feed_records, line_records, keyword_records, vote_records.

ALL_DUMPS_CTE = """
WITH alld AS (
  SELECT * FROM feed_records UNION ALL SELECT * FROM line_records
  UNION ALL SELECT * FROM keyword_records UNION ALL SELECT * FROM vote_records
), recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM alld
)
"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
FROM line_records
"""

TOPIC_SCAN_FROM_SQL = TOPIC_SCAN_SQL

DEDUPE_RECORDS_SQL = ALL_DUMPS_CTE + """
SELECT topic, "partition", "offset", count(*)::BIGINT AS copies FROM alld GROUP BY ALL HAVING count(*) > 1
"""

PARTITION_PROFILE_SQL = ALL_DUMPS_CTE + """
SELECT topic, "partition", count(*)::BIGINT AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM recs GROUP BY ALL
"""

OFFSET_GAPS_SQL = ALL_DUMPS_CTE + """, p AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM recs
)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE prev IS NOT NULL AND "offset" > prev + 1
"""

LATE_RECORDS_SQL = ALL_DUMPS_CTE + """, m AS (
  SELECT topic, "partition", "offset", "timestamp",
         max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM recs
)
SELECT topic, "partition", "offset", "timestamp", ((mx - epoch_us("timestamp")) // 1000)::BIGINT AS lateness_ms
FROM m WHERE mx - epoch_us("timestamp") > 3600000000
"""

TOPIC_RATE_PER_MINUTE_SQL = ALL_DUMPS_CTE + """
SELECT topic, date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute, count(*)::BIGINT AS records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM recs GROUP BY ALL
"""
