"""Running streaming queries: state store choice, checkpoints and completion."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk, beyond executor memory) unless
    the session already names a state store provider.

    The provider is recorded in a query's checkpoint when it first starts.
    """
    current = spark.conf.get(PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB)


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a query on ``checkpoint``.

    With ``once`` the query processes everything available (in as many
    micro-batches as the source limits allow) and stops; otherwise it runs
    until stopped.  Reusing a checkpoint resumes where the last run stopped;
    a new checkpoint replays from the start with fresh state.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


def finish(q: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``once`` to stop; raise its error if it failed."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_once(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process all available input, wait for the query to stop, raise its error if any."""
    return finish(start(writer, checkpoint, once=True, name=name))
