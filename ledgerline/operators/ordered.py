"""Order-dependent operators that stay parallel when one key is huge.

A window partitioned by a key sends all of that key's rows to one task, so a
key holding a third of the data stalls the job.  These operators split each
key's order into buckets (a column that rises with the order, such as
``offset // B`` or a global sequence number ``// B``) and work in two levels:

1. inside each (key, bucket), with an ordinary window, and
2. across buckets, on a table with one row per (key, bucket), which is small
   even for the hottest key,

then combine the two.  A bucket holds at most ``B`` rows of a key, so no task
ever sees more than that, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

DEFAULT_BUCKET_ROWS = 1 << 20
DEFAULT_BUCKET_SECONDS = 3600


def bucket_of(col: Column | str, rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Bucket of a rising integer column: ``floor(col / rows)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(rows)).cast("bigint")


def time_bucket(col: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket of a time column: the stretch of ``seconds`` that it falls into."""
    return F.floor(F.unix_seconds(F.col(col) if isinstance(col, str) else col) / seconds)


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _with_values(df: DataFrame, found: DataFrame, values: list[str], prefix: str) -> DataFrame:
    """The columns of ``df`` with those of the previous row, ``_prev`` in ``found``."""
    return found.select(
        *[c for c in df.columns],
        *[F.col(f"_prev.{v}").alias(f"{prefix}{v}") for v in values],
        F.col("_prev").isNotNull().alias(f"{prefix}exists"),
    )


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], bucket: str | None, values: list[str], prefix: str = "prev_"
) -> DataFrame:
    """Add, for each row, the values of the previous row of its key in ``order``.

    Adds ``<prefix><v>`` for every value column and ``<prefix>exists``
    (false for a key's first row).  ``bucket`` must not decrease along
    ``order`` within a key.  It may be None where the rows of any key fit one
    task: they are then shuffled once, and nothing is joined.
    """
    inner = Window.partitionBy(*keys, *([bucket] if bucket else [])).orderBy(*_cols(order))
    vals = F.struct(*[F.col(v) for v in values])
    if bucket is None:
        return _with_values(df, df.withColumn("_prev", F.lag(vals).over(inner)), values, prefix)
    marked = df.withColumn("_prev_in", F.lag(vals).over(inner)).withColumn(
        "_first_in", F.row_number().over(inner) == 1
    )
    last = df.groupBy(*keys, bucket).agg(F.max_by(vals, F.struct(*_cols(order))).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(bucket)
    carry = last.select(*keys, bucket, F.lag("_last").over(across).alias("_carry"))
    joined = marked.join(carry, [*keys, bucket], "left")
    prev = F.when(F.col("_first_in"), F.col("_carry")).otherwise(F.col("_prev_in"))
    return _with_values(df, joined.withColumn("_prev", prev), values, prefix)


def with_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: str,
    value: str,
    name: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the running sum or max of ``value`` per key along ``order``.

    With ``inclusive=False`` the current row is left out (the total of the
    rows strictly before it; null for a key's first row under ``max``).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    inner = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    frame = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    part = df.withColumn("_run_in", agg(value).over(frame))
    totals = df.groupBy(*keys, bucket).agg(agg(value).alias("_bucket_total"))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, bucket, agg("_bucket_total").over(across).alias("_carry"))
    joined = part.join(carry, [*keys, bucket], "left")
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_run_in"), F.lit(0))
    else:
        total = F.greatest(F.col("_carry"), F.col("_run_in"))
    return joined.select(*df.columns, total.alias(name))


def global_sequence(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order``, without one task seeing them all.

    The rows are range-partitioned and sorted by Spark; each sorted
    partition's row count is gathered (one row per partition, broadcast),
    and a row's number is the count of the partitions before it plus its
    position in its own partition.  The sorted rows are checkpointed first,
    so counting and numbering see the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*_cols(order)).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start")
    )
    numbered = ordered.withColumn("_pid", pid).join(F.broadcast(starts), "_pid")
    return numbered.select(*df.columns, (F.col("_start") + pos + 1).cast("bigint").alias(name))
