"""Avro bodies rewritten from their writer schema to another one, by whole batches.

The rules are those of Avro's schema resolution: fields are matched by name, a
field that the writer lacked takes the reader's default, one that the reader
lacks is dropped, and numbers, text and bytes are promoted (int to long, float
or double, long to float or double, float to double, string and bytes to one
another).  They are worked out once for each pair of schemas.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.functions import avro_batch
from ledgerline.functions.avro import AvroField, AvroRecord

# The types that a value of each type may be read as, best first.
PROMOTIONS = {
    "int": ("int", "long", "float", "double"),
    "long": ("long", "float", "double"),
    "float": ("float", "double"),
    "string": ("string", "bytes"),
    "bytes": ("bytes", "string"),
}
_ARROW = {
    "null": pa.null(), "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64(),
    "string": pa.string(), "bytes": pa.binary(),
}

MISSING_FIELD, INCOMPATIBLE = "missing_field", "incompatible_type"


def _kind(values: pa.DataType) -> str:
    """The Avro type of decoded values."""
    if pa.types.is_decimal(values):
        return f"decimal({values.precision},{values.scale})"
    return next(kind for kind, own in _ARROW.items() if own == values)


def _branch(kind: str, reader: AvroField) -> str | None:
    """The type of ``reader`` that takes a value of type ``kind``."""
    return next((b for b in PROMOTIONS.get(kind, (kind,)) if b in reader.branches), None)


class Resolution:
    """How records of one schema are written under another."""

    def __init__(self, writer: AvroRecord, reader: AvroRecord):
        self.writer, self.reader = writer, reader
        self.branches = {
            (f.name, kind): _branch(kind, f) for f in reader.fields if writer.field(f.name) for kind in writer.field(f.name).branches
        }
        self.missing = [f.name for f in reader.fields if not writer.field(f.name) and not f.has_default]

    def default(self, field: AvroField) -> pa.Scalar:
        """A field's default, of the type that the first branch of a union names."""
        value = field.default.encode("latin-1") if field.branches[0] == "bytes" else field.default
        return pa.scalar(value, _ARROW[field.branches[0]])

    def rewritten(self, cursors: avro_batch.Cursors, rows: np.ndarray, header: bytes) -> tuple[pa.Array, dict[str, np.ndarray]]:
        """The bodies of ``rows`` under the reader's schema behind ``header``, and the rows that cannot be resolved, by reason.

        The other rows of the batch are empty.  Rows that cannot be read keep their reason in ``cursors``.
        """
        n = len(cursors.at)
        fields = avro_batch.read_record(cursors, rows, self.writer)
        if self.missing:
            return pa.nulls(n, pa.binary()), {MISSING_FIELD: rows[cursors.reason[rows] == 0]}
        unfit = []

        def part(own: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            whole = np.zeros(n, np.int64)
            whole[own] = sizes
            return data, whole

        parts = [part(rows, np.tile(np.frombuffer(header, np.uint8), len(rows)), np.full(len(rows), len(header)))]
        for field in self.reader.fields:
            known = self.writer.field(field.name)
            pairs = fields[field.name] if known else [(rows, pa.repeat(self.default(field), len(rows)))]
            for own, values in pairs:
                kind = _kind(values.type)
                branch = self.branches[field.name, kind] if known else kind
                if branch is None:
                    unfit.append(own)
                    continue
                if field.union:
                    parts.append(part(own, *avro_batch.written("int", pa.repeat(field.branches.index(branch), len(own)))))
                if branch == "null":
                    continue
                if kind == "bytes" and branch == "string":
                    values = avro_batch.as_text(values)
                    unfit.append(own[values.is_null().to_numpy(zero_copy_only=False)])
                    values = values.fill_null("")
                parts.append(part(own, *avro_batch.written(branch, pc.cast(values, _ARROW.get(branch, values.type), safe=False))))
        data, sizes = avro_batch.joined(parts, n)
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        bodies = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        unfit = np.unique(np.concatenate(unfit)) if unfit else np.empty(0, np.int64)
        return bodies, {INCOMPATIBLE: unfit[cursors.reason[unfit] == 0]}
