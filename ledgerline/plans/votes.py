"""Preference votes: users per current choice, with validation and retraction.

Each vote record's value is ``user,choice`` text; the record key is noise.
A vote is valid when the value is non-null, contains a comma, and splitting
it on ',' (trailing empty fields dropped) gives at least two fields whose
second, lower-cased, is an allowed choice.  User and choice are lower-cased
and not trimmed; further fields are ignored; the empty user is a user.
Votes apply in (timestamp, partition, offset) order; an invalid vote changes
nothing, so a user's earlier valid vote stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import split_fields, utf8
from ledgerline.operators.counts import regroup_count
from ledgerline.operators.ordered import (
    DEFAULT_BUCKET_ROWS,
    DEFAULT_BUCKET_SECONDS,
    bucket_of,
    global_sequence,
    time_bucket,
    with_previous,
    with_running,
)
from ledgerline.plans.words import DUCKDB_LOWER
from ledgerline.session import run_folder, table_path
from ledgerline.sinks.tables import write_and_read
from ledgerline.sinks.topics import TopicTarget, append_records, as_target
from ledgerline.sources.topics import delivered, records

VOTES = "vote_records"
# The choices a vote may name.
ALLOWED = ("green", "blue", "red")
VOTE_ORDER = ["timestamp", "partition", "offset"]


def vote_checks(recs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Every vote record with its text, user, choice and reject reason (null when valid).

    Reasons, the first that applies: null_value, no_comma, missing_choice,
    choice_not_allowed.
    """
    text = utf8("value")
    fields = split_fields(text, ",")
    user = F.lower(F.get(fields, 0))
    choice = F.lower(F.get(fields, 1))
    reason: Column = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~text.contains(","), "no_comma")
        .when(F.size(fields) < 2, "missing_choice")
        .when(~choice.isin(*allowed), "choice_not_allowed")
    )
    return recs.select(
        "partition", "offset", "timestamp", text.alias("text"), user.alias("user"), choice.alias("choice"),
        reason.alias("reason"),
    )


def valid_votes(recs: DataFrame) -> DataFrame:
    """(user, choice, partition, offset, timestamp) of every valid vote."""
    return vote_checks(recs).where(F.col("reason").isNull()).select("user", "choice", "partition", "offset", "timestamp")


def votes(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Vote records: position, value and timestamp; without ``distinct``, those delivered twice stay twice."""
    return (records if distinct else delivered)(spark, table_path(tables_dir, VOTES), ["value", "timestamp"])


def current_choices(valid: DataFrame) -> DataFrame:
    """Each user's last valid vote: user, choice, partition, offset, timestamp."""
    last = valid.groupBy("user").agg(
        F.max_by(F.struct("choice", "partition", "offset", "timestamp"), F.struct(*VOTE_ORDER)).alias("r")
    )
    return last.select("user", "r.choice", "r.partition", "r.offset", "r.timestamp")


def count_preferences(valid: DataFrame) -> DataFrame:
    """Users per current choice; a choice every user left shows 0."""
    return regroup_count(current_choices(valid), "choice", "count", keep_zero_from=valid.select("choice"))


def preference_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users whose latest valid vote names each choice, written as a keyed table."""
    counts = count_preferences(valid_votes(votes(spark, tables_dir, distinct=False)))
    return write_and_read(spark, counts, run_folder(spark, "preference_count"), ["choice"])


def current_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current choice with the record that set it."""
    return current_choices(valid_votes(votes(spark, tables_dir, distinct=False)))


def vote_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of vote records that fail validation, with the reason."""
    chk = vote_checks(votes(spark, tables_dir))
    return chk.where(F.col("reason").isNotNull()).select("partition", "offset", F.col("text").alias("value"), "reason")


def re_keyed(valid: DataFrame) -> DataFrame:
    """Valid votes as user-to-choice records (UTF-8 key and value) with their source position."""
    return valid.select(
        "partition", "offset", "timestamp",
        F.col("user").cast("binary").alias("key"), F.col("choice").cast("binary").alias("value"),
    )


def stream_to_topic(spark: SparkSession, tables_dir: str, output: str | TopicTarget | None = None) -> DataFrame:
    """Append the validated, re-keyed votes to an intermediate user-to-choice topic: a folder or another target."""
    out = as_target(output or run_folder(spark, "user_choices"))
    append_records(re_keyed(valid_votes(votes(spark, tables_dir))), out)
    return spark.read.format(out.format).options(**out.options).load()


def sequenced(valid: DataFrame, bucket_rows: int) -> DataFrame:
    """Valid votes numbered 1, 2, ... in vote order, with the user's previous choice."""
    seq = global_sequence(valid, VOTE_ORDER).withColumn("_bucket", bucket_of("seq", bucket_rows))
    return with_previous(seq, ["user"], ["seq"], "_bucket", ["choice"])


def preference_changes(spark: SparkSession, tables_dir: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per user: valid votes, changes of choice, first and current choice.

    Each stretch of ``bucket_seconds`` of a user's votes is summed up first, so
    no task holds all votes of a busy user.  Then the first choice of a stretch
    is compared with the last one of the stretch before it.
    """
    valid = valid_votes(votes(spark, tables_dir)).withColumn("_bucket", time_bucket("timestamp", bucket_seconds))
    each = with_previous(valid, ["user", "_bucket"], VOTE_ORDER, None, ["choice"])
    order = F.struct(*VOTE_ORDER)
    stretches = each.groupBy("user", "_bucket").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("prev_exists") & (F.col("prev_choice") != F.col("choice"))).alias("changes"),
        F.min_by("choice", order).alias("first"),
        F.max_by("choice", order).alias("last"),
    )
    s = with_previous(stretches, ["user"], ["_bucket"], None, ["last"])
    changed = F.col("prev_exists") & (F.col("prev_last") != F.col("first"))
    stretch = F.struct("_bucket")
    return s.groupBy("user").agg(
        F.sum("votes").alias("votes"),
        (F.sum("changes") + F.count_if(changed)).alias("changes"),
        F.min_by("first", stretch).alias("first_choice"),
        F.max_by("last", stretch).alias("current_choice"),
    )


def count_trace(valid: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every intermediate choice count: after each valid vote, the count of the
    choice it left (step 0, when the user had voted before) and of the choice
    it names (step 1).

    A running count per choice is sequential; it is computed per bucket of
    the vote sequence and carried across buckets (``with_running``), so even
    a choice named by every vote is spread over many tasks.
    """
    s = sequenced(valid, bucket_rows)
    events = s.select(
        "seq",
        F.explode(
            F.array(
                F.when(F.col("prev_exists"), F.struct(F.lit(0).alias("step"), F.col("prev_choice").alias("choice"), F.lit(-1).alias("delta"))),
                F.struct(F.lit(1).alias("step"), F.col("choice").alias("choice"), F.lit(1).alias("delta")),
            )
        ).alias("e"),
    ).where(F.col("e").isNotNull()).select("seq", "e.step", "e.choice", "e.delta")
    events = events.withColumn("_bucket", bucket_of("seq", bucket_rows))
    run = with_running(events, ["choice"], ["seq", "step"], "_bucket", "delta", "count")
    return run.select("seq", F.col("step").cast("int").alias("step"), "choice", F.col("count").cast("bigint").alias("count"))


def preference_count_trace(spark: SparkSession, tables_dir: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every intermediate choice count, one after each step of each valid vote."""
    return count_trace(valid_votes(votes(spark, tables_dir)), bucket_rows)


def distinct_voters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct users with a valid vote (HyperLogLog++, 0.5% error)."""
    v = valid_votes(votes(spark, tables_dir, distinct=False))
    return v.agg(F.approx_count_distinct("user", 0.005).alias("voters"))


# ------------------------------------------------------------------ expected results in SQL
# DuckDB SQL over a view named vote_records.

VOTES_CTE = """
WITH vrecs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM vote_records
), t AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v FROM vrecs
), f AS (
  SELECT *, CASE WHEN v = '' THEN [''] WHEN rtrim(v, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(v, ','), ',') END AS fs FROM t
), chk AS (
  SELECT "partition", "offset", "timestamp", v,
         """ + DUCKDB_LOWER.format(x="fs[1]") + """ AS "user",
         """ + DUCKDB_LOWER.format(x="fs[2]") + """ AS choice,
         CASE WHEN v IS NULL THEN 'null_value'
              WHEN NOT contains(v, ',') THEN 'no_comma'
              WHEN len(fs) < 2 THEN 'missing_choice'
              WHEN """ + DUCKDB_LOWER.format(x="fs[2]") + """ NOT IN ('green', 'blue', 'red') THEN 'choice_not_allowed'
         END AS reason
  FROM f
), valid AS (
  SELECT * FROM chk WHERE reason IS NULL
), cur AS (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM valid
)
"""

PREFERENCE_COUNT_SQL = VOTES_CTE + """
SELECT c.choice, count(cur."user")::BIGINT AS count
FROM (SELECT DISTINCT choice FROM valid) c LEFT JOIN cur ON cur.choice = c.choice AND cur.rn = 1
GROUP BY c.choice
"""

CURRENT_PREFERENCES_SQL = VOTES_CTE + """
SELECT "user", choice, "partition", "offset", "timestamp" FROM cur WHERE rn = 1
"""

VOTE_REJECTS_SQL = VOTES_CTE + """
SELECT "partition", "offset", v AS value, reason FROM chk WHERE reason IS NOT NULL
"""

STREAM_TO_TOPIC_SQL = VOTES_CTE + """
SELECT "partition", "offset", "timestamp", encode("user") AS key, encode(choice) AS value FROM valid
"""

PREFERENCE_CHANGES_SQL = VOTES_CTE + """, seqd AS (
  SELECT *, lag(choice) OVER (PARTITION BY "user" ORDER BY "timestamp", "partition", "offset") AS prev,
         row_number() OVER (PARTITION BY "user" ORDER BY "timestamp", "partition", "offset") AS k
  FROM valid
)
SELECT "user", count(*)::BIGINT AS votes,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> choice)::BIGINT AS changes,
       arg_min(choice, k) AS first_choice, arg_max(choice, k) AS current_choice
FROM seqd GROUP BY "user"
"""

PREFERENCE_COUNT_TRACE_SQL = VOTES_CTE + """, seqd AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS seq FROM valid
), prev AS (
  SELECT seq, choice, lag(choice) OVER (PARTITION BY "user" ORDER BY seq) AS old FROM seqd
), ev AS (
  SELECT seq, 0 AS step, old AS choice, -1 AS d FROM prev WHERE old IS NOT NULL
  UNION ALL
  SELECT seq, 1 AS step, choice, 1 AS d FROM prev
)
SELECT seq::BIGINT AS seq, step::INTEGER AS step, choice,
       sum(d) OVER (PARTITION BY choice ORDER BY seq, step ROWS UNBOUNDED PRECEDING)::BIGINT AS count
FROM ev
"""
