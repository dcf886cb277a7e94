"""Topics copied from one message system or store to another, losing and repeating nothing."""

from __future__ import annotations

from hashlib import sha1

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.session import run_folder
from ledgerline.sinks.topics import TopicTarget, append_records
from ledgerline.sources.topics import ENVELOPE, ENVELOPE_COLUMNS
from ledgerline.streaming.deliveries import delivered_once
from ledgerline.streaming.runner import finish, start, use_rocksdb_state

HEADERS = "array<struct<key: string, value: binary>>"
MIRRORED = f"topic string, key binary, value binary, headers {HEADERS}"
# Names of the headers that a copied record carries: its place in the source, and the run and batch that copied it.
ORIGIN, COPIED_BY = "mirrored-from", "mirrored-by"

DUMPS = ("feed_records", "line_records", "keyword_records", "vote_records")


def _load(reader, store: TopicTarget, schema) -> DataFrame:
    """Records of a store; a message system knows its own schema, files are told theirs."""
    if store.format == "kafka":
        return reader.format(store.format).options(includeHeaders="true", **store.options).load()
    return reader.format(store.format).schema(schema).options(**store.options).load()


def _header(name: str) -> Column:
    return F.get(F.filter("headers", lambda h: h.key == name), F.lit(0)).value.cast("string")


def _copies(spark: SparkSession, target: TopicTarget) -> DataFrame:
    """The records of a target; none where nothing has been written yet."""
    try:
        return _load(spark.read, target, MIRRORED)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], MIRRORED)
        raise


def mirror_query(
    spark: SparkSession, source: TopicTarget, target: TopicTarget, checkpoint: str, topics: tuple[str, ...] | None = None,
    arrived: TopicTarget | None = None, once: bool = True,
) -> StreamingQuery:
    """Copy the records of ``source`` to ``target``, of all topics or some.

    Each copy names its source position in a header, so the target need only
    append.  A run may stop after writing a micro-batch, but before its
    checkpoint says so.  The next run then looks up which records of this
    micro-batch have arrived, and writes the others.  ``arrived`` says how to
    read the target if its options differ from those for writing; they may
    limit the search to the time since the stop.

    Resuming needs the same checkpoint; a new one copies everything again.
    """
    use_rocksdb_state(spark)
    records = _load(spark.readStream, source, ENVELOPE).select(*ENVELOPE_COLUMNS)
    if topics is not None:
        records = records.where(F.col("topic").isin(*topics))
    run = sha1(checkpoint.encode()).hexdigest()
    written = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        marks = {ORIGIN: F.concat_ws("/", "partition", "offset", F.unix_micros("timestamp")), COPIED_BY: F.lit(f"{run}/{batch_id}")}
        headers = F.array(*(F.struct(F.lit(name).alias("key"), mark.cast("binary").alias("value")) for name, mark in marks.items()))
        copies = batch.select("topic", "key", "value", headers.alias("headers"))
        if not written:
            there = _copies(spark, arrived or target).where(_header(COPIED_BY) == f"{run}/{batch_id}").select("topic", _header(ORIGIN).alias("origin"))
            copies = copies.withColumn("origin", _header(ORIGIN)).join(there, ["topic", "origin"], "left_anti").drop("origin")
        append_records(copies, target)
        written.add(batch_id)

    return start(delivered_once(records).writeStream.foreachBatch(write), checkpoint, once=once)


def mirrored(spark: SparkSession, target: TopicTarget) -> DataFrame:
    """The copies in a target, each with its place and time in the source."""
    place = F.split(_header(ORIGIN), "/")
    return _copies(spark, target).where(_header(ORIGIN).isNotNull()).select(
        "topic", place[0].cast("int").alias("source_partition"), place[1].cast("bigint").alias("source_offset"),
        F.timestamp_micros(place[2].cast("bigint")).alias("source_timestamp"), "key", "value",
    )


def topic_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every topic of the four dumps to a new folder; the copies found there."""
    base = run_folder(spark, "topic_mirror")
    source = TopicTarget(options={"path": tables_dir, "pathGlobFilter": f"{{{','.join(DUMPS)}}}.parquet"})
    target = TopicTarget(options={"path": f"{base}/copies"})
    finish(mirror_query(spark, source, target, f"{base}/checkpoint"))
    return mirrored(spark, target)


# Expected copies, in DuckDB SQL over views named after the dumps.
TOPIC_MIRROR_SQL = " UNION ALL ".join(
    'SELECT DISTINCT topic, "partition" AS source_partition, "offset" AS source_offset, "timestamp" AS source_timestamp, key, value FROM ' + dump
    for dump in DUMPS
)
