"""Jobs over the span fact table: export, baselines, z-score bands and reports.

``span_facts`` is the operational table of request spans.  It is dirty:
nulls in most columns, durations of -1 or absurdly large, error codes other
than 0 and 1, late rows and repeated content under new span ids.  Usable
durations are non-null and >= 0.  Every row counts, repeated content
included.  Hours and days are UTC.

Per-endpoint work is pre-aggregated before any shuffle-heavy step: the
z-score jobs first fold spans into a histogram of (endpoint, duration) with
counts, so an endpoint holding a large share of all rows reaches the join
with its baseline as a few thousand rows, not millions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import epoch_millis, floor_time, utc_date
from ledgerline.operators.payloads import OutField, with_decoded, with_encoded
from ledgerline.session import run_folder, table_path
from ledgerline.sinks.tables import write_and_read, write_table
from ledgerline.sources.jdbc import read_parquet_ranges
from ledgerline.sources.registry import Registry, load_registry

SPAN_TABLE = "span_facts"
SCHEMAS = "schema_registry"
SPAN_SUBJECT = "spans-value"
ALERT_SUBJECT = "endpoint-alerts-value"

EXPORT_COLUMNS = (
    "endpoint_id",
    "application_id",
    "host_id",
    "domain_id",
    "method",
    "duration",
    "status_code",
    "error_occurred",
    "span_created_at",
)
# Rows of an export's output table; outcome is the folder partition.
EXPORT_SCHEMA = "span_id bigint, key binary, value binary, reason string, outcome string"
BANDS = ("zscore0To1", "zscore1To2", "zscore2To3", "zscoreAbove3")
HOUR = 3600


def spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, SPAN_TABLE))


def usable() -> Column:
    return F.col("duration").isNotNull() & (F.col("duration") >= 0)


def is_error() -> Column:
    """The error flag is set only by exactly 1; other codes are not errors."""
    return F.col("error_occurred").eqNullSafe(1)


# ------------------------------------------------------------------ scan and export


def jdbc_scan(spark: SparkSession, tables_dir: str, num_partitions: int = 8) -> DataFrame:
    """The span table's id and nine exported columns, read as span_id ranges."""
    df = read_parquet_ranges(spark, table_path(tables_dir, SPAN_TABLE), "span_id", num_partitions)
    return df.select("span_id", *EXPORT_COLUMNS)


def coerce_spans(df: DataFrame) -> DataFrame:
    """Span rows as the span record: null numbers become 0, the flag is true
    only for exactly 1, the creation time becomes epoch milliseconds."""
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast(t) for c, t in (
        ("endpoint_id", "int"), ("application_id", "bigint"), ("host_id", "int"), ("domain_id", "int"),
        ("duration", "int"), ("status_code", "int"))}
    return df.select(
        "span_id",
        zero["endpoint_id"].alias("endpoint_id"),
        zero["application_id"].alias("application_id"),
        zero["host_id"].alias("host_id"),
        zero["domain_id"].alias("domain_id"),
        F.col("method").cast("string").alias("method"),
        zero["duration"].alias("duration"),
        zero["status_code"].alias("status_code"),
        is_error().alias("error_occurred"),
        epoch_millis("span_created_at").alias("span_created_at"),
    )


def export_outcomes(spark: SparkSession, source: DataFrame, tables_dir: str) -> DataFrame:
    """Every span row with its framed record or its reject reason.

    Columns: span_id, key (always null), value, reason, outcome
    ('published' or 'rejected').
    """
    entry = load_registry(spark, table_path(tables_dir, SCHEMAS), subjects=(SPAN_SUBJECT,)).latest(SPAN_SUBJECT)
    rec = coerce_spans(source)
    # A null creation time does not fit the schema's long field, so it encodes to null.
    enc = with_encoded(rec, list(EXPORT_COLUMNS), entry.schema, "value", entry.id)
    out = enc.select("span_id", F.lit(None).cast("binary").alias("key"), "value", "span_created_at")
    reason = F.when(F.col("span_created_at").isNull(), "null_span_created_at").when(
        F.col("value").isNull(), "not_encodable"
    )
    return out.select(
        "span_id", "key", "value", reason.alias("reason"),
        F.when(reason.isNull(), "published").otherwise("rejected").alias("outcome"),
    )


def span_source(spark: SparkSession, tables_dir: str, num_partitions: int | None) -> DataFrame:
    """The span table for an export: in ``num_partitions`` span_id ranges, or in one plain scan if None.

    Ranges suit a table written in span_id order, where each reads its own
    part of the files; of an unordered one every range would read all.
    """
    path = table_path(tables_dir, SPAN_TABLE)
    return spark.read.parquet(path) if num_partitions is None else read_parquet_ranges(spark, path, "span_id", num_partitions)


def export_spans(
    spark: SparkSession, tables_dir: str, output: str, num_partitions: int | None = 8, source: DataFrame | None = None
) -> str:
    """Export span rows as unkeyed framed Avro records under the latest span schema.

    Reads ``source`` (such as a database table from
    ``sources.jdbc.read_table_in_ranges``) or else the span table (see
    ``span_source``), encodes each row once and writes one
    table partitioned by outcome: ``outcome=published`` holds the topic
    records (span_id, key, value), ``outcome=rejected`` the rejected span_ids
    with the reason.  The load audit is written beside it.  Returns the
    output folder.
    """
    source = source if source is not None else span_source(spark, tables_dir, num_partitions)
    write_table(export_outcomes(spark, source, tables_dir), f"{output}/records_by_outcome", partition_by=["outcome"])
    write_table(audit(spark, output), f"{output}/audit")
    return output


def published(spark: SparkSession, output: str) -> DataFrame:
    return (
        spark.read.schema(EXPORT_SCHEMA).parquet(f"{output}/records_by_outcome")
        .where(F.col("outcome") == "published")
        .select("span_id", "key", "value")
    )


def rejected(spark: SparkSession, output: str) -> DataFrame:
    return (
        spark.read.schema(EXPORT_SCHEMA).parquet(f"{output}/records_by_outcome")
        .where(F.col("outcome") == "rejected")
        .select("span_id", "reason")
    )


def audit(spark: SparkSession, output: str) -> DataFrame:
    """Rows read, published and rejected by one export (from what it wrote)."""
    df = spark.read.schema(EXPORT_SCHEMA).parquet(f"{output}/records_by_outcome")
    return df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("outcome") == "published").alias("rows_published"),
        F.count_if(F.col("outcome") == "rejected").alias("rows_rejected"),
    )


def span_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every span row as a framed Avro record; returns the published records."""
    return published(spark, export_spans(spark, tables_dir, run_folder(spark, "span_export")))


def publish_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an export and return its audit: rows read, published and rejected."""
    out = export_spans(spark, tables_dir, run_folder(spark, "span_export"))
    return spark.read.parquet(f"{out}/audit")


def delivery_differences(source: DataFrame, records: DataFrame, reg: Registry) -> DataFrame:
    """Exported spans that a topic lacks or holds too often, compared by the nine exported fields.

    ``source`` is the span table and ``records`` the topic's distinct records
    (column ``value``).  One row for each combination of fields whose numbers
    differ, with ``expected`` (rows of the table) and ``delivered`` (records).
    Both sides are counted together in one grouping, in which nulls are equal
    and an endpoint of any size is summed up before it is shuffled.
    """
    table = coerce_spans(source).where("span_created_at is not null").select(*EXPORT_COLUMNS, F.lit(1).alias("expected"), F.lit(0).alias("delivered"))
    fields = tuple(OutField(name, table.schema[name].dataType.simpleString()) for name in EXPORT_COLUMNS)
    decoded = with_decoded(records, "value", "d", writers=reg.writers(), fields=fields).where("d.reason is null")
    topic = decoded.select(*(F.col(f"d.{name}") for name in EXPORT_COLUMNS), F.lit(0).alias("expected"), F.lit(1).alias("delivered"))
    counts = table.unionByName(topic).groupBy(*EXPORT_COLUMNS).agg(F.sum("expected").alias("expected"), F.sum("delivered").alias("delivered"))
    return counts.where("expected != delivered").withColumn("span_created_at", F.timestamp_millis("span_created_at"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def high_water_mark(spark: SparkSession, state_dir: str) -> int | None:
    """Greatest span_id exported by the committed runs kept under ``state_dir``."""
    marks = _read_or_none(spark, f"{state_dir}/marks")
    if marks is None:
        return None
    return marks.agg(F.max("high_water")).first()[0]


def export_increment(
    spark: SparkSession, tables_dir: str, state_dir: str, num_partitions: int | None = 8, source: DataFrame | None = None
) -> DataFrame:
    """One incremental export run: rows with span_id above the last committed mark.

    Rows come from ``source`` or the span table, as in ``export_spans``.

    The run writes its records to its own folder ``runs/run=<id>``
    (partitioned by outcome), then
    commits by writing one mark row (the run id, the new greatest span_id
    and the run's audit counts) under ``marks``.  Readers take only runs
    that have a mark, so a run that fails before committing publishes
    nothing, and the next run exports the same rows again.  Returns the
    rows this run published.
    """
    run_id = uuid.uuid4().hex
    mark = high_water_mark(spark, state_dir)
    source = source if source is not None else span_source(spark, tables_dir, num_partitions)
    if mark is not None:
        source = source.where(F.col("span_id") > F.lit(mark))
    out = f"{state_dir}/runs/run={run_id}"
    write_table(export_outcomes(spark, source, tables_dir), out, partition_by=["outcome"])
    written = spark.read.schema(EXPORT_SCHEMA).parquet(out)
    stats = written.agg(
        F.max("span_id").alias("top"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("outcome") == "published").alias("rows_published"),
        F.count_if(F.col("outcome") == "rejected").alias("rows_rejected"),
    ).first()
    top = stats.top if stats.top is not None else mark
    commit = spark.createDataFrame(
        [(run_id, top, stats.rows_read, stats.rows_published, stats.rows_rejected)],
        "run string, high_water bigint, rows_read bigint, rows_published bigint, rows_rejected bigint",
    )
    commit.write.mode("errorifexists").parquet(f"{state_dir}/marks/run={run_id}")
    return written.where(F.col("outcome") == "published").select("span_id", "key", "value")


def committed_exports(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every record published by the committed runs under ``state_dir``."""
    runs = spark.read.schema(EXPORT_SCHEMA + ", run string").parquet(f"{state_dir}/runs")
    marks = spark.read.parquet(f"{state_dir}/marks").select("run")
    return (
        runs.join(marks, "run", "left_semi")
        .where(F.col("outcome") == "published")
        .select("span_id", "key", "value")
    )


def span_export_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two incremental runs over a fresh state folder; returns all committed records.

    The first run exports the whole table, the second finds nothing above
    the stored mark and exports nothing.
    """
    state = run_folder(spark, "span_export_incremental")
    export_increment(spark, tables_dir, state)
    export_increment(spark, tables_dir, state)
    return committed_exports(spark, state)


# ------------------------------------------------------------------ baselines


def baselines(df: DataFrame) -> DataFrame:
    """Per endpoint: rows, timed rows, mean, sample deviation, min and max of usable durations."""
    d = F.when(usable(), F.col("duration"))
    return df.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count(d).alias("timed"),
        F.avg(d).alias("mean_duration"),
        F.stddev_samp(d).alias("stddev_duration"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
    )


def endpoint_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span count and duration mean and standard deviation per endpoint."""
    return baselines(spans(spark, tables_dir))


def duration_histogram(df: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Rows and errors per (endpoint, [extra keys,] duration) — the input of the band jobs.

    A grouped count with a map-side partial aggregate: each task sends one
    row per distinct key it saw, however many spans share it.
    """
    keys = [F.col("endpoint_id")] + (extra or []) + [F.col("duration")]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("errors"))


def band_counts(hist: DataFrame, base: DataFrame, keys: list[str]) -> DataFrame:
    """Sum a duration histogram into z-score bands against endpoint baselines.

    The baseline table has one row per endpoint; the planner broadcasts it
    when its measured size is under the broadcast threshold and otherwise
    joins by shuffle, with skew splitting for large endpoints.
    """
    b = base.select("endpoint_id", F.col("mean_duration").alias("mu"), F.col("stddev_duration").alias("sd"))
    j = hist.join(b, "endpoint_id", "left")
    ok = F.col("duration").isNotNull() & (F.col("duration") >= 0) & (F.col("sd") > 0)
    z = F.abs(F.col("duration") - F.col("mu")) / F.col("sd")
    band = F.when(~ok, None).when(z < 1, 0).when(z < 2, 1).when(z < 3, 2).otherwise(3)
    j = j.withColumn("band", band)
    aggs = [F.sum(F.when(F.col("band") == i, F.col("n")).otherwise(0)).cast("bigint").alias(name)
            for i, name in enumerate(BANDS)]
    return j.groupBy(*keys).agg(*aggs, F.sum("errors").cast("bigint").alias("errors"))


def zscore_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: spans in z-score bands of duration against its baseline, and errors."""
    df = spans(spark, tables_dir)
    return band_counts(duration_histogram(df), baselines(df), ["endpoint_id"])


def hourly_alerts(df: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: band counts against all-time baselines, errors, alert time."""
    timed = df.where(F.col("span_created_at").isNotNull())
    hist = duration_histogram(timed, [floor_time("span_created_at", HOUR).alias("window_start")])
    bands = band_counts(hist, baselines(df), ["endpoint_id", "window_start"])
    return bands.select(
        "endpoint_id", "window_start", *BANDS, "errors",
        (epoch_millis("window_start") + HOUR * 1000).alias("timestamp"),
    )


def build_alerts(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Build hourly alerts and publish them as framed records of the latest alert schema.

    Writes ``alerts`` (the alert rows) and ``records`` (key = endpoint id as
    text, value = framed alert) under ``output``; returns the alert rows.
    """
    entry = load_registry(spark, table_path(tables_dir, SCHEMAS), subjects=(ALERT_SUBJECT,)).latest(ALERT_SUBJECT)
    alerts = write_and_read(spark, hourly_alerts(spans(spark, tables_dir)), f"{output}/alerts")
    fields = [f.name for f in entry.schema.fields if f.name in alerts.columns]
    recs = with_encoded(alerts, fields, entry.schema, "value", entry.id).select(
        F.col("endpoint_id").cast("string").cast("binary").alias("key"), "value"
    )
    write_table(recs, f"{output}/records")
    return alerts


def alert_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly alert records per endpoint, published to a fresh folder."""
    return build_alerts(spark, tables_dir, run_folder(spark, "alert_build"))


def anomaly_scores(spark: SparkSession, tables_dir: str, t: float = 3.0) -> DataFrame:
    """Spans whose duration lies at least ``t`` deviations from their endpoint's mean."""
    df = spans(spark, tables_dir)
    b = baselines(df).where(F.col("stddev_duration") > 0).select(
        "endpoint_id", F.col("mean_duration").alias("mu"), F.col("stddev_duration").alias("sd")
    )
    z = (F.col("duration") - F.col("mu")) / F.col("sd")
    return (
        df.where(usable())
        .select("span_id", "endpoint_id", "duration")
        .join(b, "endpoint_id")
        .select("span_id", "endpoint_id", "duration", z.alias("zscore"))
        .where(F.abs(F.col("zscore")) >= t)
    )


# ------------------------------------------------------------------ reports


def span_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint and UTC hour: spans, errors, mean and largest usable duration."""
    df = spans(spark, tables_dir).where(F.col("span_created_at").isNotNull())
    d = F.when(usable(), F.col("duration"))
    return df.groupBy("endpoint_id", floor_time("span_created_at", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(is_error()).alias("errors"),
        F.avg(d).alias("mean_duration"),
        F.max(d).alias("max_duration"),
    )


def status_code_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: spans per status code and their share of the endpoint's spans.

    The share's window runs over the aggregated rows (one per endpoint and
    status code), never over raw spans.
    """
    counts = spans(spark, tables_dir).groupBy("endpoint_id", "status_code").agg(F.count(F.lit(1)).alias("spans"))
    total = F.sum("spans").over(Window.partitionBy("endpoint_id"))
    return counts.select("endpoint_id", "status_code", "spans", (F.col("spans") / total).alias("share"))


def host_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and UTC day: spans served, distinct endpoints and errors."""
    df = spans(spark, tables_dir).where(F.col("span_created_at").isNotNull())
    return df.groupBy("host_id", utc_date("span_created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct("endpoint_id").alias("endpoints"),
        F.count_if(is_error()).alias("errors"),
    )


def error_rate_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: errors and the error rate among spans whose flag is known."""
    agg = spans(spark, tables_dir).groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(is_error()).alias("errors"),
        F.count_if(F.col("error_occurred").isNull()).alias("unknown"),
    )
    known = F.col("spans") - F.col("unknown")
    return agg.select("*", F.when(known > 0, F.col("errors") / known).alias("error_rate"))


# ------------------------------------------------------------------ expected results in SQL
# DuckDB SQL over a view named span_facts (and schema_registry), stating what
# each job returns; tests compare the jobs with these.

JDBC_SCAN_SQL = """
SELECT span_id, endpoint_id, application_id, host_id, domain_id, method, duration, status_code,
       error_occurred, span_created_at FROM span_facts
"""

PUBLISH_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows_read, count(span_created_at)::BIGINT AS rows_published,
       (count(*) - count(span_created_at))::BIGINT AS rows_rejected FROM span_facts
"""

ENDPOINT_BASELINES_SQL = """
SELECT endpoint_id, count(*)::BIGINT AS spans,
       count(duration) FILTER (WHERE duration >= 0)::BIGINT AS timed,
       avg(duration) FILTER (WHERE duration >= 0) AS mean_duration,
       stddev_samp(duration) FILTER (WHERE duration >= 0) AS stddev_duration,
       min(duration) FILTER (WHERE duration >= 0) AS min_duration,
       max(duration) FILTER (WHERE duration >= 0) AS max_duration
FROM span_facts GROUP BY endpoint_id
"""

_BASE_CTE = """
WITH b AS (
  SELECT endpoint_id, avg(duration) FILTER (WHERE duration >= 0) AS mu,
         stddev_samp(duration) FILTER (WHERE duration >= 0) AS sd
  FROM span_facts GROUP BY endpoint_id
), z AS (
  SELECT s.*, CASE WHEN s.duration >= 0 AND b.sd > 0 THEN abs(s.duration - b.mu) / b.sd END AS z
  FROM span_facts s JOIN b USING (endpoint_id)
)
"""

_BAND_COLUMNS = """
       count(*) FILTER (WHERE z < 1)::BIGINT AS zscore0To1,
       count(*) FILTER (WHERE z >= 1 AND z < 2)::BIGINT AS zscore1To2,
       count(*) FILTER (WHERE z >= 2 AND z < 3)::BIGINT AS zscore2To3,
       count(*) FILTER (WHERE z >= 3)::BIGINT AS zscoreAbove3,
       count(*) FILTER (WHERE error_occurred = 1)::BIGINT AS errors
"""

ZSCORE_BANDS_SQL = _BASE_CTE + "SELECT endpoint_id," + _BAND_COLUMNS + "FROM z GROUP BY endpoint_id"

ALERT_BUILD_SQL = (
    _BASE_CTE
    + "SELECT endpoint_id, date_trunc('hour', span_created_at AT TIME ZONE 'UTC') AS window_start,"
    + _BAND_COLUMNS
    + ", epoch_ms(date_trunc('hour', span_created_at AT TIME ZONE 'UTC')) + 3600000 AS timestamp "
    + "FROM z WHERE span_created_at IS NOT NULL GROUP BY endpoint_id, window_start"
)

ANOMALY_SCORES_SQL = """
WITH b AS (
  SELECT endpoint_id, avg(duration) FILTER (WHERE duration >= 0) AS mu,
         stddev_samp(duration) FILTER (WHERE duration >= 0) AS sd
  FROM span_facts GROUP BY endpoint_id
)
SELECT span_id, endpoint_id, duration, (duration - mu) / sd AS zscore
FROM span_facts JOIN b USING (endpoint_id)
WHERE duration >= 0 AND sd > 0 AND abs((duration - mu) / sd) >= 3
"""

SPAN_HOURLY_SUMMARY_SQL = """
SELECT endpoint_id, date_trunc('hour', span_created_at AT TIME ZONE 'UTC') AS hour, count(*)::BIGINT AS spans,
       count(*) FILTER (WHERE error_occurred = 1)::BIGINT AS errors,
       avg(duration) FILTER (WHERE duration >= 0) AS mean_duration,
       max(duration) FILTER (WHERE duration >= 0) AS max_duration
FROM span_facts WHERE span_created_at IS NOT NULL GROUP BY ALL
"""

STATUS_CODE_DISTRIBUTION_SQL = """
SELECT endpoint_id, status_code, count(*)::BIGINT AS spans,
       count(*) / sum(count(*)) OVER (PARTITION BY endpoint_id) AS share
FROM span_facts GROUP BY endpoint_id, status_code
"""

HOST_LOAD_SQL = """
SELECT host_id, CAST(span_created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS spans,
       count(DISTINCT endpoint_id)::BIGINT AS endpoints,
       count(*) FILTER (WHERE error_occurred = 1)::BIGINT AS errors
FROM span_facts WHERE span_created_at IS NOT NULL GROUP BY ALL
"""

ERROR_RATE_BY_ENDPOINT_SQL = """
SELECT endpoint_id, count(*)::BIGINT AS spans,
       count(*) FILTER (WHERE error_occurred = 1)::BIGINT AS errors,
       count(*) FILTER (WHERE error_occurred IS NULL)::BIGINT AS unknown,
       CASE WHEN count(error_occurred) > 0
            THEN (count(*) FILTER (WHERE error_occurred = 1)) / count(error_occurred) END AS error_rate
FROM span_facts GROUP BY endpoint_id
"""
