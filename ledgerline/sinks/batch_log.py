"""An exactly-once table of micro-batch outputs, for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same rows.  ``BatchLog`` makes such replays harmless
without deleting anything:

* each attempt writes its rows to ``data/batch=<id>/attempt=<uuid>``;
* after the write succeeds, it writes one commit row to a folder of its own,
  ``data_commits/batch=<id>/attempt=<uuid>``;
* a batch that already has a commit is skipped when replayed;
* readers take only rows of committed attempts, one attempt for each batch.

An attempt may fail at any moment, also while its commit is written: what it
leaves behind is never read and never in the way of the next attempt.  Keyed
tables built from update-mode streams are read with ``latest``, the newest
committed row per key; ``compact`` folds the committed batches into a
snapshot so that reads start from it instead of from the first batch.
Snapshots are committed in the same way.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table's rows; none where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class BatchLog:
    """Micro-batch outputs under ``path``, each batch committed once."""

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema

    def _store(self, rows: DataFrame, kind: str, number: str) -> None:
        """Write rows of ``kind`` to a folder of their own, then the commit that makes them visible."""
        attempt = f"{number}/attempt={uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{self.path}/{kind}/{attempt}")
        commit = rows.sparkSession.range(1, numPartitions=1).select(F.current_timestamp().alias("committed_at"))
        commit.write.mode("errorifexists").parquet(f"{self.path}/{kind}_commits/{attempt}")

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return not _read(spark, f"{self.path}/data_commits/batch={batch_id}", "committed_at timestamp").isEmpty()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch (use as, or inside, a ``foreachBatch`` function)."""
        if not self.committed(df.sparkSession, batch_id):
            self._store(df, "data", f"batch={batch_id}")

    def commits(self, spark: SparkSession) -> DataFrame:
        """The attempt that counts for each committed batch: (batch, attempt)."""
        found = _read(spark, f"{self.path}/data_commits", "committed_at timestamp, batch bigint, attempt string")
        return found.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every committed row, with its ``batch`` number."""
        data = _read(spark, f"{self.path}/data", f"{self.schema}, batch bigint, attempt string")
        return data.join(self.commits(spark), ["batch", "attempt"], "left_semi").drop("attempt")

    def _snapshot(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        """The newest snapshot written by ``compact`` and the last batch it covers (-1 if none)."""
        commits = _read(spark, f"{self.path}/snapshots_commits", "committed_at timestamp, upto bigint, attempt string")
        newest = commits.agg(F.max(F.struct("upto", "attempt")).alias("s")).first().s
        if newest is None:
            return None, -1
        return spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/upto={newest.upto}/attempt={newest.attempt}"), newest.upto

    def _latest(self, spark: SparkSession, keys: list[str], snapshot: tuple[DataFrame | None, int], newest: int | None = None) -> DataFrame:
        """The last row of each key in a snapshot and the batches after it, up to ``newest``."""
        snap, upto = snapshot
        rows = self.rows(spark).where(F.col("batch") > upto)
        if newest is not None:
            rows = rows.where(F.col("batch") <= newest)
        if snap is not None:
            rows = snap.withColumn("batch", F.lit(upto).cast("bigint")).unionByName(rows)
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("r"))
        return last.select(*keys, *[F.col(f"r.{v}").alias(v) for v in values])

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """The newest committed row of each key (an upsert table).

        Reads the newest snapshot and only the batches after it (the batch
        number is a folder partition, so older batches are not listed).
        """
        return self._latest(spark, keys, self._snapshot(spark))

    def compact(self, spark: SparkSession, keys: list[str]) -> int:
        """Fold every committed batch into a snapshot of the latest row per key.

        Later reads start from the snapshot.  Compacting again with no new
        batch does nothing.  Returns the last batch covered.
        """
        snapshot = self._snapshot(spark)
        newest = self.commits(spark).agg(F.max("batch")).first()[0]
        if newest is None or newest <= snapshot[1]:
            return snapshot[1]
        self._store(self._latest(spark, keys, snapshot, newest), "snapshots", f"upto={newest}")
        return newest
