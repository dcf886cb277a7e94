"""Topic dumps: message-log records stored as Parquet with the record envelope.

A dump holds one row per delivered record.  A record delivered twice appears
as two identical rows at the same (topic, partition, offset); jobs count it
once.  Offsets rise along a partition; timestamps may run backwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
POSITION = ["topic", "partition", "offset"]


class EnvelopeError(ValueError):
    """A dump whose columns are not the record envelope."""


def check_envelope(df: DataFrame) -> DataFrame:
    """Refuse a DataFrame whose schema is not exactly the record envelope."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in ENVELOPE.fields]
    if got != want:
        raise EnvelopeError(f"not a record envelope: {df.schema.simpleString()}")
    return df


def _file_or_folder(reader, path: str):
    """Point a stream reader at a dump that is one file or a folder of files."""
    if path.rstrip("/").endswith(".parquet"):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_dump(spark: SparkSession, path: str | DataFrame) -> DataFrame:
    """Read a topic dump as a batch DataFrame, checking the envelope.

    Records that a connector has read can be given in place of the path.
    The schema is read from the files' footers (no data scan) and compared
    with the envelope before any rows are read.
    """
    return check_envelope(path if isinstance(path, DataFrame) else spark.read.parquet(path))


def stream_dump(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic dump (a file or a folder that grows) as a stream.

    A stream of records from a connector can be given in place of the path.
    """
    if isinstance(path, DataFrame):
        return check_envelope(path)
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_or_folder(reader, path)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read any Parquet table (a file or a folder that grows) as a stream, with the columns that it has now."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_or_folder(reader, path)


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count each delivered record once, keeping its position and ``columns``
    (default: the whole envelope).

    A record delivered again is a copy equal in every column, so the
    distinct rows of (topic, partition, offset, columns) are the distinct
    records, and only the columns a job uses are read.  Grouping on the kept
    columns runs as a hash aggregate with a map-side partial step, and a
    filter on a kept column written after this step is pushed below the
    shuffle and into the Parquet scan.
    """
    if columns is not None:
        df = df.select(*POSITION, *[c for c in columns if c not in POSITION])
    return df.distinct()


def delivered(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The records of a topic dump as delivered (position plus ``columns``), copies included.

    For results that copies cannot change, such as the latest value of a key:
    nothing is shuffled to find copies.
    """
    return read_dump(spark, path).select(*POSITION, *[c for c in columns if c not in POSITION])


def records(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The distinct records of a topic dump (position plus ``columns``)."""
    return distinct_records(read_dump(spark, path), columns)


def from_position(df: DataFrame, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Records from a starting position.

    ``"earliest"`` keeps every record, ``"latest"`` keeps none of the records
    already present (only later arrivals, which a batch read never sees), and
    a mapping of partition to offset keeps records at or after that offset,
    plus every record of partitions the mapping does not name.
    """
    if isinstance(start, str):
        if start == "earliest":
            return df
        if start == "latest":
            return df.where(F.lit(False))
        raise ValueError(f"unknown start position {start!r}")
    if not start:
        return df
    starts = F.create_map(*[x for p, o in sorted(start.items()) for x in (F.lit(int(p)), F.lit(int(o)))])
    begin = F.try_element_at(starts, F.col("partition"))
    return df.where(begin.isNull() | (F.col("offset") >= begin))


def stream_from(
    spark: SparkSession, path: str, start: str | Mapping[int, int] = "earliest", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A topic dump read as a stream from a starting position.

    ``"earliest"`` streams every record; a mapping of partition to offset
    streams records at or after those offsets (other partitions whole);
    ``"latest"`` streams only records that arrive after the stream starts:
    the last offset of every partition present at the start is recorded
    (one small aggregate of the dump) and only later offsets pass.
    """
    stream = stream_dump(spark, path, max_files_per_trigger)
    if start != "latest":
        return from_position(stream, start)
    ends = read_dump(spark, path).groupBy("topic", "partition").agg(F.max("offset").alias("end")).collect()
    if not ends:
        return stream
    last = F.create_map(
        *[x for r in ends for x in (F.concat_ws("/", F.lit(r.topic), F.lit(str(r.partition))), F.lit(int(r.end)))]
    )
    end = F.try_element_at(last, F.concat_ws("/", F.col("topic"), F.col("partition").cast("string")))
    return stream.where(end.isNull() | (F.col("offset") > end))
