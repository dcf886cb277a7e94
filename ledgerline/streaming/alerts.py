"""Live alerts: spans scored on arrival against the endpoint stats of that moment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions.text import utf8
from ledgerline.functions.time import epoch_millis, floor_time
from ledgerline.operators.payloads import TOMBSTONE, with_encoded
from ledgerline.plans import feeds
from ledgerline.plans.spans import ALERT_SUBJECT, BANDS, HOUR
from ledgerline.session import run_folder, table_path
from ledgerline.sinks.batch_log import BatchLog
from ledgerline.sinks.topics import TopicTarget, append_records
from ledgerline.sources.registry import Registry, load_registry
from ledgerline.sources.topics import POSITION, stream_dump
from ledgerline.streaming.runner import finish, start, use_rocksdb_state

COUNTS = (*BANDS, "unscored", "errors")
LIVE_ALERTS = f"endpoint_id int, window_start timestamp, {', '.join(f'{c} bigint' for c in COUNTS)}, timestamp bigint"
PUBLISHED = "key binary, value binary"

# What a group of endpoints remembers: the stats that held from some time on, and the spans that may still be scored anew.
STATS_STATE = {"endpoint": "int", "ts": "bigint", "offset": "bigint", "partition": "int", "mean": "double", "stddev": "double"}
RECENT_STATE = {"endpoint": "int", "ts": "bigint", "duration": "int", "hour": "bigint", "band": "int"}
STATE = ", ".join(
    [f"{part}_{name} array<{kind}>" for part, columns in (("stats", STATS_STATE), ("recent", RECENT_STATE)) for name, kind in columns.items()]
    + ["newest bigint"]
)
CHANGES = f"endpoint int, hour bigint, {', '.join(f'{c} bigint' for c in COUNTS)}"
UNSCORED = len(BANDS)


def held_stats(stats: pd.DataFrame) -> pd.DataFrame:
    """The stats records that held from their time on: no earlier or equally old one stands later in the log."""
    stats = stats.sort_values(["offset", "ts", "partition"], kind="stable").reset_index(drop=True)
    stats["place"] = np.arange(len(stats))
    stats = stats.sort_values(["ts", "place"], kind="stable")
    stats = stats[stats["place"] == stats.groupby("endpoint")["place"].cummax()]
    return stats.drop_duplicates(["endpoint", "ts"], keep="last").drop(columns="place")


def scored(spans: pd.DataFrame, stats: pd.DataFrame) -> np.ndarray:
    """The z-score band of each span, or ``UNSCORED``, by the stats that held at its time."""
    order = np.argsort(spans["ts"].to_numpy(), kind="stable")
    found = pd.merge_asof(spans.iloc[order][["endpoint", "ts", "duration"]], stats[["endpoint", "ts", "mean", "stddev"]], on="ts", by="endpoint")
    duration, mean, stddev = (found[c].to_numpy(float) for c in ("duration", "mean", "stddev"))
    known = (duration >= 0) & np.isfinite(mean) & np.isfinite(stddev) & (stddev > 0)
    z = np.abs(duration[known] - mean[known]) / stddev[known]
    bands = np.full(len(spans), UNSCORED)
    bands[order[known]] = np.minimum(z, UNSCORED - 1).astype(int)
    return bands


def _counted(spans: pd.DataFrame, bands: np.ndarray, sign: int) -> pd.DataFrame:
    """A row for each span with ``sign`` in the column of its band."""
    counts = np.zeros((len(spans), len(COUNTS)), np.int64)
    counts[np.arange(len(spans)), bands] = sign
    return pd.concat([spans[["endpoint", "hour"]].reset_index(drop=True), pd.DataFrame(counts, columns=COUNTS)], axis=1)


def _score(settle: int):
    """The state function of a group of endpoints; see ``live_alerts_query``."""

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = dict(zip([f.split()[0] for f in STATE.split(", ")], state.get)) if state.exists else {}

        def restored(part: str, columns: dict[str, str]) -> pd.DataFrame:
            kinds = {"int": "int32", "bigint": "int64", "double": "float64"}
            return pd.DataFrame({c: np.asarray(kept.get(f"{part}_{c}", []), kinds[k]) for c, k in columns.items()})

        rows = pd.concat(batches, ignore_index=True)
        stats, recent = restored("stats", STATS_STATE), restored("recent", RECENT_STATE)
        new = rows[rows["is_stats"]]
        if len(new):
            stats = held_stats(pd.concat([stats, new[list(STATS_STATE)]], ignore_index=True))
        spans = rows[~rows["is_stats"]].astype({"duration": "int32", "hour": "int64"})
        spans["band"] = scored(spans, stats)
        changes = [_counted(spans, spans["band"], 1)]
        changes[0]["errors"] = spans["error"].to_numpy(np.int64)
        if len(new) and len(recent):
            again = scored(recent, stats)
            moved = again != recent["band"]
            changes += [_counted(recent[moved], recent["band"][moved], -1), _counted(recent[moved], again[moved], 1)]
            recent["band"] = again
        newest = max(int(rows["ts"].max()), kept.get("newest", 0))
        recent = pd.concat([recent, spans[list(RECENT_STATE)]], ignore_index=True)
        recent = recent[recent["ts"] >= newest - settle]
        state.update((*(stats[c].tolist() for c in STATS_STATE), *(recent[c].tolist() for c in RECENT_STATE), newest))
        yield pd.concat(changes).groupby(["endpoint", "hour"], as_index=False).sum()

    return run


def live_alerts_query(
    spark: SparkSession, source: str | DataFrame, reg: Registry, alerts: BatchLog, topic: BatchLog | str | TopicTarget, checkpoint: str,
    once: bool = True, max_files: int | None = None, salts: int = 8, groups: int | None = None, settle_seconds: int = 0,
) -> StreamingQuery:
    """Hourly alerts per endpoint from the span and stats topics, read in time order; each micro-batch upserts those it changed.

    A span is scored by the stats that held at its record's time, however late
    it arrives; later stats never change its score.  Stats that arrive after
    spans of their own time still apply to these, up to ``settle_seconds``
    behind the newest record, so results do not depend on how records
    fall into micro-batches.

    Endpoints are dealt into ``groups`` (by default as many as shuffle
    partitions, with the salts), each of which remembers its endpoints' stats
    history.  The spans of one endpoint are spread over ``salts`` groups.

    ``alerts`` takes rows of ``LIVE_ALERTS`` and ``topic`` framed records of the
    latest alert schema, keyed by endpoint id.  Only a ``BatchLog`` leaves out
    records published again after a failure; they repeat counts, so readers
    that keep the newest record of an endpoint and hour are not misled.
    """
    use_rocksdb_state(spark)
    entry = reg.latest(ALERT_SUBJECT)
    groups = groups or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // salts)
    records = stream_dump(spark, source, max_files).where(F.col("topic").isin(feeds.SPANS, feeds.STATS)).dropDuplicates(POSITION)
    fields = {f.name: f for f in feeds.SPAN_FIELDS + feeds.STATS_FIELDS}
    decoded = feeds.decode_framed(records, reg, fields=tuple(fields.values()))
    is_stats = F.col("topic") == feeds.STATS
    key = utf8("key")
    named = F.when(key == key.try_cast("int").cast("string"), key.try_cast("int"))
    endpoint = F.when(is_stats, named).otherwise(F.col("d.endpoint_id"))
    usable = F.col("d.reason").isNull() | (is_stats & (F.col("d.reason") == TOMBSTONE))
    events = decoded.where(usable & endpoint.isNotNull()).select(
        is_stats.alias("is_stats"), endpoint.alias("endpoint"), F.unix_micros("timestamp").alias("ts"), "offset", "partition",
        "d.mean", "d.stddev", "d.duration", F.coalesce("d.error_occurred", F.lit(False)).alias("error"),
        F.unix_micros(floor_time(F.timestamp_millis("d.span_created_at"), HOUR)).alias("hour"),
    )
    one = F.array(F.pmod(F.xxhash64("partition", "offset"), F.lit(salts)).cast("int"))
    dealt = events.select(
        "*", F.pmod(F.xxhash64("endpoint"), F.lit(groups)).alias("group"),
        F.explode(F.when(F.col("is_stats"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(one)).alias("salt"),
    )
    changes = dealt.groupBy("group", "salt").applyInPandasWithState(
        _score(settle_seconds * 1_000_000), CHANGES, STATE, "append", GroupStateTimeout.NoTimeout
    )
    counts = changes.groupBy(F.col("endpoint").alias("endpoint_id"), F.timestamp_micros("hour").alias("window_start")).agg(
        *(F.sum(c).alias(c) for c in COUNTS)
    ).withColumn("timestamp", epoch_millis("window_start") + HOUR * 1000)
    fields = [f.name for f in entry.schema.fields if f.name in counts.columns]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        alerts.write(batch, batch_id)
        records = with_encoded(batch, fields, entry.schema, "value", entry.id).select(
            F.col("endpoint_id").cast("string").cast("binary").alias("key"), "value"
        )
        if isinstance(topic, BatchLog):
            topic.write(records, batch_id)
        else:
            append_records(records, topic)
        batch.unpersist()

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, once=once)


def live_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the feed through the live alerts; the final alerts of each endpoint and hour."""
    base = run_folder(spark, "live_alerts")
    alerts, topic = BatchLog(f"{base}/alerts", LIVE_ALERTS), BatchLog(f"{base}/topic", PUBLISHED)
    reg = load_registry(spark, table_path(tables_dir, feeds.SCHEMAS))
    finish(live_alerts_query(spark, table_path(tables_dir, feeds.FEED), reg, alerts, topic, f"{base}/checkpoint"))
    return alerts.latest(spark, ["endpoint_id", "window_start"])
