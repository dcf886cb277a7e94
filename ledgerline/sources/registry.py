"""The schema table: Avro writer schemas by id, subject and version.

Framed payloads name their writer schema by id.  A job needs few of the
registered schemas, so only those are brought to the Spark driver when it is
planned, and shipped to the executors with the decoding step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.avro import AvroRecord, SchemaError, parse_schema


@dataclass(frozen=True)
class SchemaEntry:
    id: int
    subject: str
    version: int
    schema_json: str
    schema: AvroRecord


class Registry:
    """Schemas by id, with lookup of a subject's latest version."""

    def __init__(self, entries: list[SchemaEntry]):
        self.entries = {e.id: e for e in entries}

    def writers(self) -> dict[int, AvroRecord]:
        """Writer schemas by id."""
        return {i: e.schema for i, e in self.entries.items()}

    def latest(self, subject: str) -> SchemaEntry:
        """The highest version of a subject."""
        found = [e for e in self.entries.values() if e.subject == subject]
        if not found:
            raise KeyError(f"no schema for subject {subject!r}")
        return max(found, key=lambda e: e.version)


def read_schema_table(spark: SparkSession, path: str) -> DataFrame:
    """The schema table as a DataFrame (id, subject, version, schema_json)."""
    return spark.read.parquet(path).select(
        F.col("id").cast("int"), "subject", F.col("version").cast("int"), "schema_json"
    )


def load_registry(
    spark: SparkSession, path: str, used_ids: DataFrame | None = None, subjects: tuple[str, ...] = ()
) -> Registry:
    """The schemas whose id is in ``used_ids`` (column ``id``), and the latest of each of ``subjects``.

    With neither, all schemas.  A schema that is needed but not supported
    stops the job with its id.
    """
    table = read_schema_table(spark, path)
    needed = table
    if used_ids is not None or subjects:
        latest = table.where(F.col("subject").isin(*subjects)).groupBy("subject").agg(F.max_by("id", "version").alias("id")).select("id")
        ids = latest if used_ids is None else latest.union(used_ids.select("id"))
        needed = table.join(ids.distinct(), "id", "left_semi")
    entries = []
    for r in needed.collect():
        try:
            entries.append(SchemaEntry(r.id, r.subject, r.version, r.schema_json, parse_schema(r.schema_json)))
        except SchemaError as e:
            raise SchemaError(f"schema {r.id} of {r.subject!r} is not supported: {e}") from None
    return Registry(entries)


def register(spark: SparkSession, path: str, schemas: dict[str, str]) -> dict[str, int]:
    """Add schemas by subject to the schema table in folder ``path``; each subject's schema id.

    A schema that is the latest of its subject keeps its id.  Otherwise it
    becomes the next version, under a new id.  One writer at a time.
    """
    columns = "id int, subject string, version int, schema_json string"
    try:
        known = spark.read.schema(columns).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], columns)
    latest = known.where(F.col("subject").isin(*schemas)).groupBy("subject").agg(F.max_by(F.struct("*"), "version").alias("s"))
    old = {r.s.subject: r.s for r in latest.collect()}
    free = (known.agg(F.max("id")).first()[0] or 0) + 1
    new = [(subject, text) for subject, text in schemas.items() if subject not in old or old[subject].schema_json != text]
    rows = [(free + i, subject, old[subject].version + 1 if subject in old else 1, text) for i, (subject, text) in enumerate(new)]
    if rows:
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(path)
    return {subject: entry.id for subject, entry in old.items()} | {subject: number for number, subject, *_ in rows}
