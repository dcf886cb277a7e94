"""Joining a keyed stream of records with a table read from a changelog.

Two forms:

* ``join_snapshot`` matches records to the table as it finally stands
  (a fixed snapshot).  When only the records are kept it is a semi-join.
  Spark copies the table to every task when its measured size is below
  ``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides otherwise.
* ``join_asof`` matches each record to the table as it stood at the record's
  time; later table changes never revise earlier matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ordered import DEFAULT_BUCKET_SECONDS, time_bucket, with_previous, with_running


def join_snapshot(records: DataFrame, table: DataFrame, on: str, keep_table_columns: bool = False) -> DataFrame:
    """Records whose key is in the table; with ``keep_table_columns`` the table's columns too.

    Table keys are unique, so an inner join adds no rows; without the table
    columns it runs as a semi-join.
    """
    return records.join(table, on, "inner" if keep_table_columns else "left_semi")


def _state(order: list[str], value: str) -> Column:
    """A change as a value that is larger the later the change is in the log."""
    return F.struct(*order, F.col(value).alias("_value"))


def presence_steps(
    changes: DataFrame, key: str, time: str, order: list[str], value: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per key, the times at which the table's value changes, with the new value.

    The table at time t holds, for each key, the value of its last record in
    ``order`` among the records with ``time`` <= t (a null value: absent).
    Returns (key, start, end, value) intervals with a non-null value; end is
    null while the value still holds.  A key's history is split by time, so
    one with millions of changes is spread over many tasks.
    """
    at = changes.groupBy(key, F.col(time).alias("_t")).agg(F.max(_state(order, value)).alias("_s"))
    at = at.withColumn("_b", time_bucket("_t", bucket_seconds))
    held = with_running(at, [key], ["_t"], "_b", "_s", "_now", how="max").withColumn("_v", F.col("_now._value"))
    before = with_previous(held, [key], ["_t"], "_b", ["_v"]).select(key, "_t", "_b", "_v", "prev__v", "prev_exists")
    steps = before.where(~F.col("prev_exists") | ~F.col("prev__v").eqNullSafe(F.col("_v"))).select(key, "_t", "_b", "_v")
    ended = with_previous(steps, [key], ["_t"], "_b", ["_t", "_v"]).select(
        key, F.col("prev__t").alias("start"), F.col("_t").alias("end"), F.col("prev__v").alias("value")
    )
    last = steps.groupBy(key).agg(F.max_by(F.struct("_t", "_v"), "_t").alias("l"))
    lasting = last.select(key, F.col("l._t").alias("start"), F.lit(None).cast(changes.schema[time].dataType).alias("end"), F.col("l._v").alias("value"))
    return ended.unionByName(lasting).where(F.col("value").isNotNull())


def counted_between_changes(
    records: DataFrame, changes: DataFrame, key: str, time: str, name: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """(``key``, ``time``, ``name``): the records counted, those of a key together as long as the key does not change.

    Each count stands at the time of its first record, where the key has the
    same value as at the times of the others, so ``join_asof`` matches them
    alike.  Counts never span two stretches of ``bucket_seconds``, which keeps
    a hot key spread over many tasks.
    """
    events = records.select(key, time, F.lit(False).alias("_changes")).unionByName(changes.select(key, time, F.lit(True).alias("_changes")))
    # ordered by time alone, the running maximum takes in changes at a record's own time
    so_far = Window.partitionBy(key, "_b").orderBy(time)
    since = F.max(F.when(F.col("_changes"), F.col(time))).over(so_far)
    asking = events.withColumn("_b", time_bucket(time, bucket_seconds)).withColumn("_since", since).where(~F.col("_changes"))
    return asking.groupBy(key, "_b", "_since").agg(F.min(time).alias(time), F.count(F.lit(1)).alias(name)).select(key, time, name)


def join_asof(
    records: DataFrame, changes: DataFrame, key: str, time: str, order: list[str], value: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Each record with the table value that held for its key at its time, as ``table_value`` (inner).

    Records of keys that the table never had are dropped first.  Then records
    and changes run along together in time, and each record takes the latest
    change so far; a change at the same time as a record applies to it.  A hot
    key is split by time over many tasks.
    """
    known = records.join(changes.select(key).distinct(), key, "left_semi")
    state = changes.select(key, time, F.lit(0).alias("_kind"), _state(order, value).alias("_s"))
    asking = known.select(key, time, F.lit(1).alias("_kind"), F.struct(*records.columns).alias("_record"))
    events = asking.unionByName(state, allowMissingColumns=True).withColumn("_b", time_bucket(time, bucket_seconds))
    run = with_running(events, [key], [time, "_kind"], "_b", "_s", "_now", how="max")
    found = run.where((F.col("_kind") == 1) & F.col("_now._value").isNotNull())
    return found.select("_record.*", F.col("_now._value").alias("table_value"))
