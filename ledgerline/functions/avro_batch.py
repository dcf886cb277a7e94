"""Avro bodies of a whole Arrow batch decoded and encoded field by field.

Every row has a cursor into its payload.  A field is read from all rows at
once with NumPy, which moves their cursors on; a row whose payload cannot be
read keeps the first reason and takes no further part.  Schemas are the flat
records of ``ledgerline.functions.avro``, whose reasons and rules hold here too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.functions.avro import INT_MAX, INT_MIN, AvroRecord, decimal_digits

REASONS = [None, "tombstone", "truncated", "bad_magic", "unknown_schema", "malformed", "trailing_bytes"]
TOMBSTONE, TRUNCATED, BAD_MAGIC, UNKNOWN_SCHEMA, MALFORMED, TRAILING = range(1, len(REASONS))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each value starts and the last one ends."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run of the given size, one run after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def as_text(values: pa.Array) -> pa.Array:
    """Binary values as text; null where they are not UTF-8."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        if len(values) == 1:
            return pa.nulls(1, pa.string())
        half = len(values) // 2
        return pa.concat_arrays([as_text(values[:half]), as_text(values[half:])])


def _decimals(data: np.ndarray, offsets: np.ndarray, digits: tuple[int, int]) -> pa.Array:
    """Decimal numbers from the big-endian bytes of their unscaled values, at most 16 each."""
    sizes = np.diff(offsets)
    negative = np.zeros(len(sizes), bool)
    negative[sizes > 0] = data[offsets[:-1][sizes > 0]] >= 128
    whole = np.where(negative[:, None], 255, 0).astype(np.uint8).repeat(16, 1)
    for place in range(16):
        there = sizes > place
        whole[there, place] = data[offsets[1:][there] - 1 - place]
    return pa.Array.from_buffers(pa.decimal128(*digits), len(sizes), [None, pa.py_buffer(whole.tobytes())])


def _unscaled(numbers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The big-endian bytes of unscaled values, as few as hold them, and how many each has."""
    whole = np.frombuffer(numbers.buffers()[1], np.uint8)[16 * numbers.offset :][: 16 * len(numbers)].reshape(-1, 16)[:, ::-1]
    sign = whole >= 128
    spare = (whole[:, :-1] == np.where(sign[:, :1], 255, 0)) & (sign[:, 1:] == sign[:, :1])
    unused = np.logical_and.accumulate(spare, 1).sum(1)
    return whole[np.arange(16) >= unused[:, None]], 16 - unused


class Cursors:
    """Payloads of a batch and how far each is read."""

    def __init__(self, payloads: pa.Array):
        self.data, offsets = _flat(payloads)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.reason = np.zeros(len(payloads), np.int8)
        self.reason[payloads.is_null().to_numpy(zero_copy_only=False)] = TOMBSTONE

    def readable(self) -> np.ndarray:
        return np.flatnonzero(self.reason == 0)

    def keep(self, rows: np.ndarray, good: np.ndarray, reason: int, *values: np.ndarray) -> tuple[np.ndarray, ...]:
        """``rows`` and their ``values`` where ``good``; the others end with ``reason``."""
        if good.all():
            return rows, *values
        self.reason[rows[~good]] = reason
        return rows[good], *(v[good] for v in values)

    def fixed(self, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The next ``size`` bytes of each row."""
        (rows,) = self.keep(rows, self.end[rows] - self.at[rows] >= size, TRUNCATED)
        found = self.data[self.at[rows][:, None] + np.arange(size)]
        self.at[rows] += size
        return rows, found

    def varint(self, rows: np.ndarray, most: int = 10) -> tuple[np.ndarray, np.ndarray]:
        """The next zig-zag number of each row, of at most ``most`` bytes."""
        value, ended = np.zeros(len(self.at), np.uint64), []
        for place in range(most):
            rows, byte = self.fixed(rows, 1)
            byte = byte[:, 0]
            value[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * place)
            ended.append(rows[byte < 0x80])
            rows = rows[byte >= 0x80]
            if not len(rows):
                break
        self.reason[rows] = MALFORMED
        rows = np.sort(np.concatenate(ended))
        z = value[rows]
        return rows, (z >> np.uint64(1)).view(np.int64) ^ -(z & np.uint64(1)).view(np.int64)

    def value(self, rows: np.ndarray, kind: str) -> tuple[np.ndarray, pa.Array]:
        """The next value of each row."""
        if kind == "null":
            return rows, pa.nulls(len(rows))
        if kind == "int":
            rows, found = self.varint(rows, 5)
            rows, found = self.keep(rows, (found >= INT_MIN) & (found <= INT_MAX), MALFORMED, found)
            return rows, pa.array(found.astype(np.int32))
        if kind == "long":
            rows, found = self.varint(rows)
            return rows, pa.array(found)
        if kind == "boolean":
            rows, found = self.fixed(rows, 1)
            return rows, pa.array(found[:, 0] == 1)
        if kind in ("double", "float"):
            size = 8 if kind == "double" else 4
            rows, found = self.fixed(rows, size)
            return rows, pa.array(np.ascontiguousarray(found).view(f"<f{size}")[:, 0])
        rows, size = self.varint(rows)
        rows, size = self.keep(rows, size >= 0, MALFORMED, size)
        rows, size = self.keep(rows, size <= self.end[rows] - self.at[rows], TRUNCATED, size)
        found = self.data[_runs(self.at[rows], size)]
        self.at[rows] += size
        offsets = np.append(0, np.cumsum(size)).astype(np.int32)
        if decimal_digits(kind):
            small = size <= 16
            numbers = _decimals(found, offsets, decimal_digits(kind)).filter(pa.array(small))
            return self.keep(rows, small, MALFORMED)[0], numbers
        values = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(found)])
        if kind == "string":
            values = as_text(values)
            good = values.is_valid()
            if values.null_count:
                self.reason[rows[~good.to_numpy(zero_copy_only=False)]] = MALFORMED
                rows, values = rows[good.to_numpy(zero_copy_only=False)], values.filter(good)
        return rows, values


def read_headers(cursors: Cursors) -> np.ndarray:
    """Schema id of each framed payload: byte 0, then the id in four bytes."""
    ids = np.zeros(len(cursors.at), np.int32)
    rows = cursors.readable()
    (rows,) = cursors.keep(rows, cursors.end[rows] - cursors.at[rows] >= 5, TRUNCATED)
    rows, header = cursors.fixed(rows, 5)
    rows, header = cursors.keep(rows, header[:, 0] == 0, BAD_MAGIC, header)
    ids[rows] = np.ascontiguousarray(header[:, 1:]).view(">i4")[:, 0]
    return ids


def read_record(cursors: Cursors, rows: np.ndarray, schema: AvroRecord) -> dict[str, list[tuple[np.ndarray, pa.Array]]]:
    """The fields of the bodies of ``rows``, which must end with their last field.

    A field has a (rows, values) pair for each type that it takes in the batch.
    """
    fields = {}
    for field in schema.fields:
        if field.union:
            rows, branch = cursors.varint(rows)
            rows, branch = cursors.keep(rows, (branch >= 0) & (branch < len(field.branches)), MALFORMED, branch)
            read = [cursors.value(rows[branch == i], kind) for i, kind in enumerate(field.branches)]
        else:
            read = [cursors.value(rows, field.branches[0])]
        fields[field.name] = [pair for pair in read if len(pair[0])]
        rows = rows[cursors.reason[rows] == 0]
    cursors.keep(rows, cursors.at[rows] == cursors.end[rows], TRAILING)
    return fields


def _converted(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Values as ``target``; null where a number is wanted and they are none."""
    kind = values.type
    if kind == target:
        return values
    number = pa.types.is_integer(kind) or pa.types.is_boolean(kind)
    if pa.types.is_null(kind) or pa.types.is_integer(target) and not number:
        return pa.nulls(len(values), target)
    if pa.types.is_binary(kind) and pa.types.is_string(target):
        # Bytes read as Latin-1, where a byte from 128 on is two bytes of UTF-8.
        data, offsets = _flat(values)
        data = data[offsets[0] : offsets[-1]]
        ends = np.append(0, np.cumsum(1 + (data >= 128)))[offsets - offsets[0]].astype(np.int32)
        return pa.Array.from_buffers(target, len(values), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes().decode("latin-1").encode())])
    return pc.cast(values, target)


def gathered(parts: list[tuple[np.ndarray, pa.Array]], good: np.ndarray, target: pa.DataType) -> pa.Array:
    """One column from (rows, values) pairs; null in rows that have none or are not ``good``."""
    if not parts:
        return pa.nulls(len(good), target)
    rows = np.concatenate([r for r, _ in parts])
    place = np.full(len(good), -1)
    place[rows] = np.arange(len(rows))
    values = pa.concat_arrays([_converted(v, target) for _, v in parts])
    return values.take(pa.array(place, mask=~good | (place < 0)))


# ---------------------------------------------------------------- encoding


def _varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of zig-zag numbers, one after another, and how many each has."""
    z = ((values << 1) ^ (values >> 63)).view(np.uint64)
    groups = z[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    sizes = np.maximum((groups != 0).sum(1), 1)
    place = np.arange(10)
    whole = (groups & np.uint64(0x7F)).astype(np.uint8) | np.where(place < sizes[:, None] - 1, 0x80, 0).astype(np.uint8)
    return whole[place < sizes[:, None]], sizes


def _fits(kind: str, column: pa.DataType) -> bool:
    """Whether values of a column can be written as an Avro type."""
    is_ = pa.types
    if decimal_digits(kind):
        return column == pa.decimal128(*decimal_digits(kind))
    return {
        "boolean": is_.is_boolean(column),
        "int": is_.is_integer(column),
        "long": is_.is_integer(column),
        "float": is_.is_floating(column) or is_.is_integer(column),
        "double": is_.is_floating(column) or is_.is_integer(column),
        "string": is_.is_string(column),
        "bytes": is_.is_binary(column),
    }.get(kind, False)


def written(kind: str, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Avro bytes of values without nulls, one after another, and how many each has."""
    n = len(values)
    if kind in ("int", "long"):
        return _varints(values.cast(pa.int64()).to_numpy())
    if kind == "boolean":
        return values.cast(pa.uint8()).to_numpy(), np.ones(n, np.int64)
    if kind in ("double", "float"):
        size = 8 if kind == "double" else 4
        numbers = values.cast(pa.float64()).to_numpy().astype(f"<f{size}")
        return numbers.view(np.uint8), np.full(n, size)
    if decimal_digits(kind):
        data, sizes = _unscaled(values)
        return joined([_varints(sizes), (data, sizes)], n)
    data, offsets = _flat(values.cast(pa.binary()))
    sizes = np.diff(offsets)
    return joined([_varints(sizes), (data[offsets[0] : offsets[-1]], sizes)], n)


def joined(parts: list[tuple[np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each row's parts behind one another."""
    total = sum((sizes for _, sizes in parts), np.zeros(n, np.int64))
    out = np.empty(int(total.sum()), np.uint8)
    at = np.cumsum(total) - total
    for data, sizes in parts:
        out[_runs(at, sizes)] = data
        at = at + sizes
    return out, total


def encode_records(rows: pa.StructArray, schema: AvroRecord, header: bytes = b"") -> pa.Array:
    """Each row as an Avro body behind ``header``; null where a value does not fit the schema.

    A field that the rows lack takes the schema's default.
    """
    n = len(rows)
    good = rows.is_valid().to_numpy(zero_copy_only=False)
    parts = [(np.tile(np.frombuffer(header, np.uint8), n), np.full(n, len(header)))]
    names = [f.name for f in rows.type]
    for field in schema.fields:
        if field.name in names:
            column = rows.field(field.name)
        elif field.has_default:
            column = pa.array([field.default] * n)
        else:
            raise ValueError(f"no value for field {field.name!r}")
        missing = column.is_null().to_numpy(zero_copy_only=False)
        kind = next((b for b in field.branches if _fits(b, column.type)), None)
        if kind == "int" and column.type == pa.int64():
            numbers = column.fill_null(0).to_numpy()
            wide = (numbers < INT_MIN) | (numbers > INT_MAX)
            if "long" in field.branches and wide.any():
                kind = "long"
            else:
                good &= ~wide | missing
                missing = missing | wide
        good &= ~missing if not field.nullable else True
        good &= missing if kind is None else True
        there = ~missing if kind is not None else np.zeros(n, bool)
        if field.union:
            null_branch = field.branches.index("null") if field.nullable else 0
            parts.append(_varints(np.where(there, field.branches.index(kind) if kind else 0, null_branch).astype(np.int64)))
        if kind is not None:
            data, own = written(kind, column.filter(pa.array(there)))
            sizes = np.zeros(n, np.int64)
            sizes[there] = own
            parts.append((data, sizes))
    data, sizes = joined(parts, n)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    bodies = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.if_else(pa.array(good), bodies, pa.scalar(None, pa.binary()))
