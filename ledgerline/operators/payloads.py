"""Decoding and encoding Avro payload columns on the executors.

The codec in ``ledgerline.functions.avro_batch`` runs inside Arrow UDFs: Spark
ships column batches to the Python workers, the codec reads each field from
all payloads of a batch at once, and the result comes back as one struct
column.  Everything around the codec (topic filters, key filters,
deduplication, joins, aggregates, JSON text) stays in Spark's own operators, so
filters placed before the decode step are applied before any payload is
touched.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import avro_batch
from ledgerline.functions.avro import AvroRecord, decimal_digits
from ledgerline.functions.avro_resolution import Resolution
from ledgerline.functions.avro_sql import with_body


@dataclass(frozen=True)
class OutField:
    """A typed output column taken by name from the decoded record.

    When the writer schema lacks the field, ``default`` is used.
    """

    name: str
    spark_type: str
    default: object = None


_ARROW = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}
_AVRO_TO_SPARK = {"int": "int", "long": "bigint", "double": "double", "float": "float", "boolean": "boolean",
                  "string": "string", "bytes": "string", "null": "string"}
# Column types whose values an Avro type takes as they are.
_TAKEN = {"int": T.IntegralType, "long": T.IntegralType, "boolean": T.BooleanType, "string": T.StringType, "bytes": T.BinaryType}

TOMBSTONE = "tombstone"


def _arrow_type(spark_type: str) -> pa.DataType:
    digits = decimal_digits(spark_type)
    return pa.decimal128(*digits) if digits else _ARROW[spark_type]


def _spark_type(kind: str) -> str:
    """The column type of an Avro type's values; decimals have the same name in both."""
    return _AVRO_TO_SPARK.get(kind, kind)


def _json_column(name: str, spark_type: str) -> str:
    """The hidden column that carries a writer field of one type to the JSON step."""
    return f"_{spark_type}_{name}"


def with_decoded(
    df: DataFrame,
    value: str,
    out: str,
    *,
    writers: dict[int, AvroRecord] | None = None,
    bare: AvroRecord | None = None,
    fields: tuple[OutField, ...] = (),
    with_json: bool = False,
) -> DataFrame:
    """Add column ``out``: ``struct<reason, schema_id, record, fields...>`` of the payload column ``value``.

    Give ``writers`` (schema id to writer schema) for framed payloads, or
    ``bare`` for bodies that start at byte 0.  ``reason`` is null for a
    decoded payload, ``tombstone`` for a null payload, and otherwise the
    first problem found: ``truncated``, ``bad_magic``, ``unknown_schema``,
    ``malformed`` or ``trailing_bytes``.  With ``with_json``, ``record`` is the
    decoded record as JSON text: every writer field, nulls included, in writer
    order.
    """
    if (writers is None) == (bare is None):
        raise ValueError("give exactly one of writers= or bare=")
    schemas = {None: bare} if writers is None else dict(writers)
    carried = {(f.name, _spark_type(f.value_type)) for s in schemas.values() for f in s.fields} if with_json else set()
    columns = [(f.name, f.name, f.spark_type) for f in fields]
    columns += [(_json_column(*c), *c) for c in sorted(carried)]
    defaults = {f.name: f.default for f in fields if f.default is not None}

    def run(values: pa.Array) -> pa.Array:
        cursors = avro_batch.Cursors(values)
        found = defaultdict(list)
        ids = np.zeros(len(values), np.int32) if writers is None else avro_batch.read_headers(cursors)
        rows = cursors.readable()
        for schema_id in [None] if writers is None else np.unique(ids[rows]).tolist():
            own = rows if schema_id is None else rows[ids[rows] == schema_id]
            schema = schemas.get(schema_id)
            if schema is None:
                cursors.reason[own] = avro_batch.UNKNOWN_SCHEMA
                continue
            read = avro_batch.read_record(cursors, own, schema)
            for out_name, name, spark_type in columns:
                if name in read and (out_name == name or _spark_type(schema.field(name).value_type) == spark_type):
                    found[out_name] += read[name]
                elif out_name == name and name in defaults:
                    found[out_name].append((own, pa.repeat(pa.scalar(defaults[name], _arrow_type(spark_type)), len(own))))
        good = cursors.reason == 0
        reasons = pa.array(avro_batch.REASONS, pa.string()).take(pa.array(cursors.reason))
        arrays = [avro_batch.gathered(found[name], good, _arrow_type(spark_type)) for name, _, spark_type in columns]
        schema_ids = pa.array(ids, mask=~good) if writers is not None else pa.nulls(len(ids), pa.int32())
        return pa.StructArray.from_arrays([reasons, schema_ids, *arrays], ["reason", "schema_id", *(c[0] for c in columns)])

    ddl = ", ".join(["reason: string", "schema_id: int", *("`" + name.replace("`", "``") + f"`: {spark_type}" for name, _, spark_type in columns)])
    # Marked nondeterministic so the optimizer never copies the decode step
    # into a filter pushed below a shuffle: each payload is decoded once.
    staged = df.withColumn(out, F.arrow_udf(run, f"struct<{ddl}>").asNondeterministic()(F.col(value)))
    d = F.col(out)
    record = F.lit(None).cast("string")
    if with_json:
        for schema_id, schema in schemas.items():
            own = F.struct(*(d[_json_column(f.name, _spark_type(f.value_type))].alias(f.name) for f in schema.fields))
            is_own = d["reason"].isNull() if schema_id is None else d["schema_id"] == schema_id
            record = F.when(is_own, F.to_json(own, {"ignoreNullFields": "false"})).otherwise(record)
    return staged.withColumn(
        out,
        F.struct(d["reason"].alias("reason"), d["schema_id"].alias("schema_id"), record.alias("record"), *(d[f.name].alias(f.name) for f in fields)),
    )


def upgraded(
    topic: Column | str, value: Column | str, writers: dict[int, AvroRecord], targets: dict[str, tuple[int, AvroRecord]]
) -> Column:
    """Framed payloads rewritten under their topic's target schema: ``struct<value, reason>``.

    ``targets`` gives a topic's target as schema id and schema.  A payload
    already under it keeps its bytes, and a null payload stays null.
    ``reason`` is null unless the payload is rejected: it cannot be decoded
    (see ``with_decoded``), lacks a field without a default
    (``missing_field``), holds a value that does not fit
    (``incompatible_type``), or its topic has no target (``no_target``).
    """
    resolutions = {
        (writer, topic): Resolution(schema, target) for writer, schema in writers.items() for topic, (_, target) in targets.items()
    }

    def run(topics: pa.Array, values: pa.Array) -> pa.Array:
        cursors = avro_batch.Cursors(values)
        ids = avro_batch.read_headers(cursors)
        result, rejected = values, np.full(len(values), None, object)
        names = topics.dictionary_encode()
        codes = names.indices.fill_null(-1).to_numpy()
        readable = cursors.readable()
        for code, schema_id in np.unique(np.stack([codes[readable], ids[readable]], 1), axis=0).tolist():
            rows = readable[(codes[readable] == code) & (ids[readable] == schema_id)]
            target = targets.get(names.dictionary[code].as_py()) if code >= 0 else None
            if schema_id not in writers:
                cursors.reason[rows] = avro_batch.UNKNOWN_SCHEMA
            elif target is None:
                rejected[rows] = "no_target"
            elif schema_id == target[0]:
                avro_batch.read_record(cursors, rows, writers[schema_id])
            else:
                header = b"\x00" + target[0].to_bytes(4, "big", signed=True)
                bodies, misfits = resolutions[schema_id, names.dictionary[code].as_py()].rewritten(cursors, rows, header)
                for reason, own in misfits.items():
                    rejected[own] = reason
                own = np.zeros(len(values), bool)
                own[rows] = True
                result = pc.if_else(pa.array(own), bodies, result)
        failed = (cursors.reason != 0) & (cursors.reason != avro_batch.TOMBSTONE)
        rejected[failed] = np.array(avro_batch.REASONS, object)[cursors.reason[failed]]
        reasons = pa.array(rejected, pa.string())
        return pa.StructArray.from_arrays([pc.if_else(reasons.is_null(), result, pa.scalar(None, pa.binary())), reasons], ["value", "reason"])

    return F.arrow_udf(run, "struct<value: binary, reason: string>").asNondeterministic()(topic, value)


def encoded(record: Column, schema: AvroRecord, schema_id: int | None = None) -> Column:
    """Encode a struct column as Avro bodies under ``schema``.

    Fields are matched by name; a field absent from the struct takes the
    schema default.  With ``schema_id`` the body is framed (byte 0, the id
    as 4 big-endian bytes, then the body).  A row whose values do not fit
    the schema gives null.
    """
    header = b"\x00" + int(schema_id).to_bytes(4, "big", signed=True) if schema_id is not None else b""
    udf = F.arrow_udf(lambda rows: avro_batch.encode_records(rows, schema, header), "binary")
    return udf.asNondeterministic()(record)


def with_encoded(
    df: DataFrame, names: list[str], schema: AvroRecord, out: str, schema_id: int | None = None
) -> DataFrame:
    """Add column ``out``: the named columns encoded as Avro bodies under ``schema``.

    The batch codec encodes each row once, also where rows are filtered by the
    result.  Integer, boolean and text schemas whose columns are of other
    types, or are missing, are encoded by built-in expressions, which convert
    the values.  Either way a row whose values do not fit the schema gives null.
    """
    columns = {n: F.col("`" + n.replace("`", "``") + "`") for n in names}
    if not _taken_as_is(df.select(*columns.values()).schema, schema):
        encoded_df = with_body(df, columns, schema, out, schema_id)
        if encoded_df is not None:
            return encoded_df
    return df.withColumn(out, encoded(F.struct(*columns.values()), schema, schema_id))


def _taken_as_is(columns: T.StructType, schema: AvroRecord) -> bool:
    """Whether every field of a record has a column of its one type."""
    types = {c.name: c.dataType for c in columns}
    kinds = {f.name: [b for b in f.branches if b != "null"] for f in schema.fields}
    return bool(kinds) and all(len(k) == 1 and isinstance(types.get(name), _TAKEN.get(k[0], ())) for name, k in kinds.items())
