"""Jobs over the telemetry feed dump: framed Avro spans, stats and alerts.

The feed dump mixes four topics.  ``spans``, ``endpoint-stats`` and
``endpoint-alerts`` carry registry-framed payloads (byte 0, a 4-byte
big-endian schema id, the Avro body); ``endpoint-stats-raw`` carries bare
bodies under the latest raw-stats schema and 8-byte long keys.  A null
payload is a tombstone.  Every job counts a record delivered twice once.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.binary import bytes_to_int, bytes_to_long, decimal_long, long_to_bytes
from ledgerline.functions.text import control_trim, utf8, utf8_strict
from ledgerline.functions.time import floor_time, local_datetime, utc_date
from ledgerline.operators.ordered import time_bucket, with_previous, with_running
from ledgerline.operators.payloads import TOMBSTONE, OutField, encoded, upgraded, with_decoded
from ledgerline.plans.spans import SPAN_TABLE, baselines
from ledgerline.session import run_folder, table_path
from ledgerline.sinks.tables import write_and_read, write_table
from ledgerline.sinks.topics import TopicTarget, append_records
from ledgerline.sources.registry import Registry, load_registry, read_schema_table
from ledgerline.sources.topics import delivered, from_position, read_dump, records

FEED = "feed_records"
SCHEMAS = "schema_registry"

SPANS = "spans"
STATS = "endpoint-stats"
ALERTS = "endpoint-alerts"
STATS_RAW = "endpoint-stats-raw"
FRAMED_TOPICS = (SPANS, STATS, ALERTS)

STATS_SUBJECT = "endpoint-stats-value"
RAW_STATS_SUBJECT = "endpoint-stats-raw-value"

# Feed kinds a reader may ask for, and the topic each one reads.
KINDS = {"Span": SPANS, "Stats": STATS, "Alerts": ALERTS}

SPAN_FIELDS = (
    OutField("endpoint_id", "int"),
    OutField("application_id", "bigint"),
    OutField("host_id", "int"),
    OutField("domain_id", "int"),
    OutField("method", "string"),
    OutField("duration", "int"),
    OutField("status_code", "int"),
    OutField("error_occurred", "boolean"),
    OutField("span_created_at", "bigint"),
)
# The declared stats type: fields a writer lacks take these defaults.
STATS_FIELDS = (
    OutField("endpoint_id", "int"),
    OutField("mean", "double", 0.0),
    OutField("stddev", "double", 0.0),
    OutField("create_timestamp", "bigint", 0),
)
ALERT_FIELDS = (
    OutField("endpoint_id", "int"),
    OutField("zscore0To1", "bigint"),
    OutField("zscore1To2", "bigint"),
    OutField("zscore2To3", "bigint"),
    OutField("zscoreAbove3", "bigint"),
    OutField("errors", "bigint"),
    OutField("timestamp", "bigint"),
)


def feed(
    spark: SparkSession, tables_dir: str, topics: tuple[str, ...] | None = None, distinct: bool = True
) -> DataFrame:
    """Feed records, optionally of some topics only; without ``distinct``, those delivered twice stay twice.

    The topic filter sits above the deduplication; Spark pushes it below the
    shuffle and into the Parquet scan.
    """
    df = (records if distinct else delivered)(spark, table_path(tables_dir, FEED), ["key", "value", "timestamp"])
    return df if topics is None else df.where(F.col("topic").isin(*topics))


def header_id() -> Column:
    """Schema id of a framed payload, null where it has no header."""
    framed = (F.length("value") >= 5) & (F.substring("value", 1, 1) == F.lit(b"\x00"))
    return F.when(framed, bytes_to_int(F.substring("value", 2, 4)))


def registry(
    spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = FRAMED_TOPICS, subjects: tuple[str, ...] = (), key: bytes | None = None
) -> Registry:
    """The schemas that the payloads of some framed topics name in their headers, and the latest of ``subjects``.

    The ids are found in one pass over the headers of these topics alone (of
    the records with ``key``, if given), summed up where they are read.
    Without topics nothing is read but the schema table.
    """
    used = None
    if topics:
        framed = read_dump(spark, table_path(tables_dir, FEED)).where(F.col("topic").isin(*topics))
        used = (framed if key is None else framed.where(F.col("key") == F.lit(key))).select(header_id().alias("id")).distinct()
    return load_registry(spark, table_path(tables_dir, SCHEMAS), used, subjects)


def decode_framed(df: DataFrame, reg: Registry, fields=(), with_json=False) -> DataFrame:
    """Add column ``d``: the framed payload decoded under the schema its id names."""
    return with_decoded(df, "value", "d", writers=reg.writers(), fields=fields, with_json=with_json)


def decode_raw(df: DataFrame, reg: Registry, fields=(), with_json=False) -> DataFrame:
    """Add column ``d``: the bare payload decoded under the latest raw-stats schema.

    Without such a schema no raw payload can be read: each gets the reason
    ``unknown_schema`` (a null payload stays a tombstone).
    """
    try:
        schema = reg.latest(RAW_STATS_SUBJECT).schema
    except KeyError:
        reason = F.when(F.col("value").isNull(), F.lit(TOMBSTONE)).otherwise(F.lit("unknown_schema"))
        nothing = F.struct(
            reason.alias("reason"), F.lit(None).cast("int").alias("schema_id"), F.lit(None).cast("string").alias("record"),
            *[F.lit(None).cast(f.spark_type).alias(f.name) for f in fields],
        )
        return df.withColumn("d", nothing)
    return with_decoded(df, "value", "d", bare=schema, fields=fields, with_json=with_json)


def _ok() -> Column:
    return F.col("d.reason").isNull()


def _fields(fields) -> list[Column]:
    return [F.col(f"d.{f.name}").alias(f.name) for f in fields]


# ------------------------------------------------------------------ decoding


def framed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable framed record, decoded under its own writer schema.

    Schemas are resolved per record, so one topic may mix versions.
    """
    reg = registry(spark, tables_dir)
    dec = decode_framed(feed(spark, tables_dir, FRAMED_TOPICS), reg, with_json=True).where(_ok())
    schemas = read_schema_table(spark, table_path(tables_dir, SCHEMAS)).select(
        F.col("id").alias("schema_id"), "subject", "version"
    )
    return dec.select("topic", "partition", "offset", F.col("d.schema_id").alias("schema_id"), F.col("d.record").alias("record")).join(
        schemas, "schema_id", "left"
    ).select("topic", "partition", "offset", "schema_id", "subject", "version", "record")


def select_feed(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """One feed chosen by kind ('Span', 'Stats' or 'Alerts'), decoded to JSON records."""
    if kind not in KINDS:
        raise ValueError(f"unknown feed kind {kind!r}; expected one of {sorted(KINDS)}")
    reg = registry(spark, tables_dir, (KINDS[kind],))
    dec = decode_framed(feed(spark, tables_dir, (KINDS[kind],)), reg, with_json=True).where(_ok())
    return dec.select(
        F.lit(kind).alias("kind"), "partition", "offset", utf8("key").alias("key"), F.col("d.record").alias("record")
    )


def feed_select(spark: SparkSession, tables_dir: str, kind: str = "Span") -> DataFrame:
    """The span feed (or another kind), decoded."""
    return select_feed(spark, tables_dir, kind)


def typed_stats(spark: SparkSession, tables_dir: str, reg: Registry | None = None, distinct: bool = True) -> DataFrame:
    """Decodable stats records as the declared stats type, with tombstones marked.

    Columns: partition, offset, timestamp, key (UTF-8, untrimmed), tombstone,
    and the four stats fields (null for a tombstone).
    """
    reg = reg or registry(spark, tables_dir, (STATS,))
    dec = decode_framed(feed(spark, tables_dir, (STATS,), distinct), reg, fields=STATS_FIELDS)
    return dec.where(_ok() | (F.col("d.reason") == TOMBSTONE)).select(
        "partition",
        "offset",
        "timestamp",
        utf8("key").alias("key"),
        F.col("d.reason").eqNullSafe(TOMBSTONE).alias("tombstone"),
        *_fields(STATS_FIELDS),
    )


def typed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats topic decoded into the declared stats type, defaults filled."""
    return typed_stats(spark, tables_dir).where(~F.col("tombstone")).select(
        "partition", "offset", "key", *[f.name for f in STATS_FIELDS]
    )


def avro_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bare stats bodies of the raw topic, keyed by 8-byte big-endian longs."""
    reg = registry(spark, tables_dir, (), (RAW_STATS_SUBJECT,))
    dec = decode_raw(feed(spark, tables_dir, (STATS_RAW,)), reg, fields=STATS_FIELDS).where(_ok())
    return dec.select("partition", "offset", bytes_to_long("key").alias("key"), *_fields(STATS_FIELDS))


def primitive_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys decoded by each topic's key type (text, or an 8-byte long)."""
    df = feed(spark, tables_dir)
    raw = F.col("topic") == STATS_RAW
    text = utf8_strict("key")
    return df.select(
        "topic",
        "partition",
        "offset",
        F.when(~raw, text).alias("key_text"),
        F.when(raw, bytes_to_long("key")).otherwise(decimal_long(text)).alias("key_long"),
    )


def _reasons(spark: SparkSession, tables_dir: str, reg: Registry) -> DataFrame:
    """Every feed record with the decode reason (null when it decodes)."""
    framed = decode_framed(feed(spark, tables_dir, FRAMED_TOPICS), reg)
    raw = decode_raw(feed(spark, tables_dir, (STATS_RAW,)), reg)
    return framed.unionByName(raw)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: records whose non-null payload cannot be decoded, with the reason."""
    reg = registry(spark, tables_dir, subjects=(RAW_STATS_SUBJECT,))
    bad = _reasons(spark, tables_dir, reg).where(F.col("d.reason").isNotNull() & (F.col("d.reason") != TOMBSTONE))
    return bad.select(
        "topic", "partition", "offset", F.length("value").cast("int").alias("length"), F.col("d.reason").alias("reason")
    )


def upgrade_feeds(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Rewrite the framed topics under each topic's latest schema, into a new folder; the upgraded records.

    Fields are matched by name, and those that a writer lacked take their
    defaults.  Positions, times and keys stay as they are, as do tombstones and
    records that are up to date, so upgrading the result changes nothing.
    Records that cannot be decoded or lack a field without a default go to
    ``outcome=rejected`` with the reason, beside ``outcome=upgraded``.
    """
    subjects = {topic: f"{topic}-value" for topic in FRAMED_TOPICS}
    reg = registry(spark, tables_dir, subjects=tuple(subjects.values()))
    found = {e.subject for e in reg.entries.values()}
    targets = {topic: (reg.latest(s).id, reg.latest(s).schema) for topic, s in subjects.items() if s in found}
    new = feed(spark, tables_dir, FRAMED_TOPICS).withColumn("new", upgraded("topic", "value", reg.writers(), targets))
    rejected = F.col("new.reason").isNotNull()
    result = new.select(
        "topic", "partition", "offset", "timestamp", "key", F.when(rejected, F.col("value")).otherwise(F.col("new.value")).alias("value"),
        "new.reason", F.when(rejected, "rejected").otherwise("upgraded").alias("outcome"),
    )
    write_table(result, output, partition_by=["outcome"])
    written = spark.read.schema(result.schema).parquet(output)
    return written.where("outcome = 'upgraded'").drop("reason", "outcome")


def feed_upgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The framed topics under each topic's latest schema, so that readers meet one version only."""
    return upgrade_feeds(spark, tables_dir, run_folder(spark, "feed_upgrade"))


# ------------------------------------------------------------------ reports


def span_rows(dec: DataFrame) -> DataFrame:
    """Decoded span fields with the creation time as a timestamp."""
    cols = [F.col(f"d.{f.name}").alias(f.name) for f in SPAN_FIELDS[:-1]]
    return dec.select(
        "partition", "offset", *cols, F.timestamp_millis(F.col("d.span_created_at")).alias("span_created_at")
    )


def span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The span feed decoded into typed span rows with readable times."""
    reg = registry(spark, tables_dir, (SPANS,))
    return span_rows(decode_framed(feed(spark, tables_dir, (SPANS,)), reg, fields=SPAN_FIELDS).where(_ok()))


def alert_rows(dec: DataFrame, zone: str = "UTC") -> DataFrame:
    """Alert report rows from decoded alert records with a non-null key."""
    return dec.where(_ok() & F.col("key").isNotNull()).select(
        "partition",
        "offset",
        control_trim(utf8("key")).alias("key"),
        *_fields(ALERT_FIELDS[:-1]),
        local_datetime(F.col("d.timestamp"), zone).alias("received_at"),
        F.col("d.record").alias("raw_event"),
    )


def decoded_alerts(spark: SparkSession, tables_dir: str, reg: Registry | None = None) -> DataFrame:
    reg = reg or registry(spark, tables_dir, (ALERTS,))
    return decode_framed(feed(spark, tables_dir, (ALERTS,)), reg, fields=ALERT_FIELDS, with_json=True)


def alert_report(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Decoded alerts flattened, keys trimmed, receive times local to ``zone``.

    Alerts with a null key or an undecodable payload are left out (they are
    the alert part of the quarantine), and the job carries on past them.
    """
    return alert_rows(decoded_alerts(spark, tables_dir), zone)


def alert_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint and UTC day of the alert time: alerts received and summed counts."""
    dec = decoded_alerts(spark, tables_dir).where(_ok() & F.col("key").isNotNull())
    day = utc_date(F.timestamp_millis(F.col("d.timestamp")))
    return dec.groupBy(F.col("d.endpoint_id").alias("endpoint_id"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        *[F.sum(f"d.{z}").alias(z) for z in ("zscore0To1", "zscore1To2", "zscore2To3", "zscoreAbove3")],
        F.sum("d.errors").alias("errors"),
        F.count_if(F.col("d.errors").isNull()).alias("missing_errors"),
    )


def alert_episodes(spark: SparkSession, tables_dir: str, bucket_days: int = 30) -> DataFrame:
    """Each endpoint's alerts of consecutive hours joined into episodes, to see how long trouble lasted.

    An hour without an alert ends an episode.  Runs are found on one row for
    each endpoint and hour, within stretches of ``bucket_days``, and joined
    across their borders, so a history of any length is spread over many tasks.
    """
    alerts = decoded_alerts(spark, tables_dir).where(_ok() & F.col("key").isNotNull())
    hours = alerts.groupBy(F.col("d.endpoint_id").alias("endpoint_id"), floor_time(F.timestamp_millis("d.timestamp"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("d.zscoreAbove3").alias("zscoreAbove3"), F.sum("d.errors").alias("errors")
    )
    dealt = hours.withColumn("bucket", time_bucket("hour", bucket_days * 86400))
    before = with_previous(dealt, ["endpoint_id"], ["hour"], "bucket", ["hour"])
    follows = F.col("prev_exists") & (F.unix_seconds("hour") - F.unix_seconds("prev_hour") == 3600)
    episodes = with_running(before.withColumn("begins", (~follows).cast("int")), ["endpoint_id"], ["hour"], "bucket", "begins", "episode")
    return episodes.groupBy("endpoint_id", "episode").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), *(F.sum(c).alias(c) for c in ("alerts", "zscoreAbove3", "errors"))
    ).drop("episode")


def schema_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per framed topic and writer schema id, with the schema's subject and version.

    Only the 5-byte header is read (built-in expressions, no decoding).
    """
    df = feed(spark, tables_dir, FRAMED_TOPICS).withColumn("schema_id", header_id()).where("schema_id is not null")
    usage = df.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    schemas = read_schema_table(spark, table_path(tables_dir, SCHEMAS)).select(
        F.col("id").alias("schema_id"), "subject", "version"
    )
    return usage.join(schemas, "schema_id", "left").select(
        "topic", "schema_id", "subject", "version", "records", "first_seen", "last_seen"
    )


# ------------------------------------------------------------------ tables


LOG_ORDER = ("offset", "timestamp", "partition")


def latest_stats(typed: DataFrame) -> DataFrame:
    """Current stats per key: the last record per key, unless it is a tombstone.

    ``max_by`` over a struct picks each key's last record with a partial
    aggregate before the shuffle, so a hot key costs one row per task.
    """
    cols = ["tombstone", "partition", "offset"] + [f.name for f in STATS_FIELDS]
    last = typed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max_by(F.struct(*cols), F.struct(*LOG_ORDER)).alias("r")
    )
    return last.where(~F.col("r.tombstone")).select(
        "key", *[F.col(f"r.{f.name}").alias(f.name) for f in STATS_FIELDS], "r.partition", "r.offset"
    )


def stats_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats topic read as a table: current stats per endpoint key."""
    return latest_stats(typed_stats(spark, tables_dir, distinct=False))


def refreshed_stats(baselines: DataFrame, published: DataFrame) -> DataFrame:
    """The records that turn a ``published`` stats table (column ``key``) into the stats of ``baselines``.

    Every endpoint with a usable duration is an update, changed or not; a
    single duration deviates by 0.  Published keys of no such endpoint are
    deleted.
    """
    updates = baselines.where("timed > 0").select(
        F.col("endpoint_id").cast("string").alias("key"), "endpoint_id", F.col("mean_duration").alias("mean"),
        F.coalesce("stddev_duration", F.lit(0.0)).alias("stddev"), F.lit(False).alias("deleted"),
    )
    gone = published.select("key").join(updates, "key", "left_anti").withColumn("deleted", F.lit(True))
    return updates.unionByName(gone, allowMissingColumns=True)


def refresh_stats(spark: SparkSession, tables_dir: str, output: str, topic: str | TopicTarget | None = None) -> DataFrame:
    """Recompute all endpoint stats from the span table and publish them as the new stats table.

    ``changes`` under ``output`` holds the records as rows, which are returned.
    They are then appended to ``topic`` (by default ``output/topic``): updates
    framed under the latest stats schema with this run's time, deletes with a
    null value.  Publishing them again after a failure changes nothing.
    """
    changes = refreshed_stats(baselines(spark.read.parquet(table_path(tables_dir, SPAN_TABLE))), stats_latest(spark, tables_dir))
    changes = write_and_read(spark, changes, f"{output}/changes")
    entry = registry(spark, tables_dir, (), (STATS_SUBJECT,)).latest(STATS_SUBJECT)
    value = encoded(F.struct("endpoint_id", "mean", "stddev", F.unix_millis(F.current_timestamp()).alias("create_timestamp")), entry.schema, entry.id)
    updates = changes.where("not deleted").select(F.col("key").cast("binary").alias("key"), value.alias("value"))
    deletes = changes.where("deleted").select(F.col("key").cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"))
    append_records(updates.unionByName(deletes), topic or f"{output}/topic")
    return changes


def stats_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All endpoint stats recomputed from the span table and published, with deletes for endpoints that have none."""
    return refresh_stats(spark, tables_dir, run_folder(spark, "stats_refresh"))


def lookup_stats(spark: SparkSession, tables_dir: str, key: str = "4017") -> tuple[DataFrame, Observation]:
    """Decoded stats history of one key, and an observation counting its rejects.

    The key filter runs on the raw bytes before any payload is decoded.
    Matching records that do not decode are counted in the observation's
    metric ``rejects`` once the history is computed.
    """
    reg = registry(spark, tables_dir, (STATS,), key=key.encode("utf-8"))
    obs = Observation("stats_lookup")
    df = feed(spark, tables_dir, (STATS,)).where(F.col("key") == F.lit(key.encode("utf-8")))
    dec = decode_framed(df, reg, fields=STATS_FIELDS).observe(
        obs, F.count_if(F.col("d.reason").isNotNull() & (F.col("d.reason") != TOMBSTONE)).alias("rejects")
    )
    history = dec.where(_ok()).select("partition", "offset", utf8("key").alias("key"), *_fields(STATS_FIELDS))
    return history, obs


def stats_lookup(spark: SparkSession, tables_dir: str, key: str = "4017") -> DataFrame:
    """Decoded stats history of one key (records that do not decode are left out)."""
    return lookup_stats(spark, tables_dir, key)[0]


def republish_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded stats as bare bodies under the latest stats schema, long keys."""
    reg = registry(spark, tables_dir, (STATS,), (STATS_SUBJECT,))
    target = reg.latest(STATS_SUBJECT).schema
    typed = typed_stats(spark, tables_dir, reg).where(~F.col("tombstone"))
    body = encoded(F.struct(*[f.name for f in STATS_FIELDS]), target)
    return typed.select("partition", "offset", long_to_bytes("endpoint_id").alias("key"), body.alias("value"))


def stats_publish(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Republish decoded stats as bare Avro bodies under 8-byte keys, written to a folder."""
    out = output or run_folder(spark, "stats_publish")
    return write_and_read(spark, republish_stats(spark, tables_dir), out)


def dual_feed(
    spark: SparkSession, tables_dir: str, start: Mapping[int, int] | None = None, output: str | None = None
) -> DataFrame:
    """The full current stats table beside span records from a start position.

    The two feeds are separate jobs, written to their own folders: stats
    from the earliest record, read as a table; spans from ``start`` (offset
    per span partition, default 0).  They are shown side by side, not joined.
    """
    reg = registry(spark, tables_dir, (STATS, SPANS))
    out = output or run_folder(spark, "dual_feed")
    stats = decode_framed(feed(spark, tables_dir, (STATS,)), reg, with_json=True)
    stats = stats.where((_ok() | (F.col("d.reason") == TOMBSTONE)) & F.col("key").isNotNull())
    last = stats.groupBy(utf8("key").alias("key")).agg(
        F.max_by(F.struct("partition", "offset", F.col("d.record").alias("value"), F.col("d.reason").alias("reason")),
                 F.struct(*LOG_ORDER)).alias("r")
    )
    stats_table = last.where(F.col("r.reason").isNull()).select(
        F.lit("stats").alias("feed"), "r.partition", "r.offset", "key", "r.value"
    )
    spans = decode_framed(from_position(feed(spark, tables_dir, (SPANS,)), dict(start or {})), reg, with_json=True)
    span_feed = spans.where(_ok()).select(
        F.lit("span").alias("feed"), "partition", "offset", F.lit(None).cast("string").alias("key"),
        F.col("d.record").alias("value"),
    )
    write_table(stats_table, f"{out}/stats")
    write_table(span_feed, f"{out}/span")
    return spark.read.parquet(f"{out}/stats").unionByName(spark.read.parquet(f"{out}/span"))


# ------------------------------------------------------------------ fan-out

TARGETS = ("spans", "stats", "alerts", "stats_raw", "rejects", "tombstones")


def route(spark: SparkSession, tables_dir: str, reg: Registry) -> DataFrame:
    """Every distinct feed record with its target table and decoded fields.

    Records of a topic without a table of its own are rejects.
    """
    all_fields = {f.name: f for f in SPAN_FIELDS + STATS_FIELDS + ALERT_FIELDS}
    fields = tuple(all_fields.values())
    is_raw = F.col("topic").eqNullSafe(STATS_RAW)
    framed = decode_framed(feed(spark, tables_dir).where(~is_raw), reg, fields=fields, with_json=True)
    raw = decode_raw(feed(spark, tables_dir, (STATS_RAW,)), reg, fields=fields, with_json=True)
    both = framed.unionByName(raw)
    reason = F.col("d.reason")
    known = F.coalesce(F.col("topic").isin(*FRAMED_TOPICS, STATS_RAW), F.lit(False))
    target = (
        F.when(~known, "rejects")
        .when(reason == TOMBSTONE, "tombstones")
        .when(reason.isNotNull(), "rejects")
        .when((F.col("topic") == ALERTS) & F.col("key").isNull(), "rejects")
        .when(F.col("topic") == SPANS, "spans")
        .when(F.col("topic") == STATS, "stats")
        .when(F.col("topic") == ALERTS, "alerts")
        .when(F.col("topic") == STATS_RAW, "stats_raw")
        .otherwise("rejects")
    )
    reject_reason = F.when(~known, "unknown_topic").when((reason.isNull()) & (F.col("topic") == ALERTS) & F.col("key").isNull(), "null_key").otherwise(
        F.when(reason != TOMBSTONE, reason)
    )
    return both.select(
        "*", F.length("value").cast("int").alias("length"), target.alias("target"), reject_reason.alias("reject_reason")
    )


def fan_out(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Route the feed dump into typed span, stats, alert and raw-stats tables plus a quarantine.

    The dump is decoded once into a routed table partitioned by target; each
    typed table then reads only its own part.  A run writes everything under
    ``output/run=<id>`` and commits last by writing ``output/committed``
    (the run id and the row count per target).  Running again on a committed
    output changes nothing and returns the committed counts; a run that
    failed before its commit is ignored and simply redone.
    """
    done = _committed_fanout(spark, output)
    if done is not None:
        return done
    run = f"{output}/run={uuid.uuid4().hex}"
    reg = registry(spark, tables_dir, subjects=(RAW_STATS_SUBJECT,))
    routed_path = f"{run}/routed"
    write_table(route(spark, tables_dir, reg).drop("value"), routed_path, partition_by=["target"])
    routed = spark.read.parquet(routed_path)

    def part(t):
        return routed.where(F.col("target") == t)

    write_table(span_rows(part("spans")), f"{run}/spans")
    write_table(
        part("stats").select("partition", "offset", utf8("key").alias("key"), *_fields(STATS_FIELDS)), f"{run}/stats"
    )
    write_table(alert_rows(part("alerts")), f"{run}/alerts")
    write_table(
        part("stats_raw").select("partition", "offset", bytes_to_long("key").alias("key"), *_fields(STATS_FIELDS)),
        f"{run}/stats_raw",
    )
    write_table(
        part("rejects").select("topic", "partition", "offset", "length", F.col("reject_reason").alias("reason")),
        f"{run}/rejects",
    )
    write_table(part("tombstones").select("topic", "partition", "offset", "key"), f"{run}/tombstones")
    counts = routed.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    targets = spark.createDataFrame([(t,) for t in TARGETS], "target string")
    summary = targets.join(counts, "target", "left").select(
        "target", F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(run).alias("run")
    )
    write_table(summary.coalesce(1), f"{output}/committed")
    return spark.read.parquet(f"{output}/committed").select("target", "rows")


def _committed_fanout(spark: SparkSession, output: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(f"{output}/committed")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    return df.select("target", "rows")


def feed_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fan the feed dump out into a fresh folder; one row per target with rows written."""
    return fan_out(spark, tables_dir, run_folder(spark, "feed_fanout"))


# ------------------------------------------------------------------ expected results in SQL
# DuckDB SQL over views named feed_records and schema_registry, for the jobs
# that need no payload decoding.

PRIMITIVE_PAYLOADS_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_records),
t AS (
  SELECT topic, "partition", "offset", key,
         CASE WHEN topic <> 'endpoint-stats-raw' THEN try(decode(key)) END AS key_text FROM recs
)
SELECT topic, "partition", "offset", key_text,
       CASE WHEN topic = 'endpoint-stats-raw' THEN
              CASE WHEN octet_length(key) = 8 THEN ('0x' || hex(key))::UBIGINT::BIGINT END
            WHEN regexp_full_match(key_text, '-?[0-9]+') THEN try_cast(key_text AS BIGINT) END AS key_long
FROM t
"""

SCHEMA_USAGE_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_records),
f AS (
  SELECT topic, "timestamp", ('0x' || substr(hex(value), 3, 8))::UBIGINT AS u FROM recs
  WHERE topic IN ('spans', 'endpoint-stats', 'endpoint-alerts') AND octet_length(value) >= 5
    AND substr(hex(value), 1, 2) = '00'
), g AS (
  SELECT topic, (CASE WHEN u >= 2147483648 THEN u::BIGINT - 4294967296 ELSE u::BIGINT END)::INTEGER AS schema_id,
         count(*)::BIGINT AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM f GROUP BY ALL
)
SELECT g.topic, g.schema_id, r.subject, r.version, g.records, g.first_seen, g.last_seen
FROM g LEFT JOIN schema_registry r ON r.id = g.schema_id
"""
