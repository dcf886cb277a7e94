"""Avro binary encoding of flat records, written from the Avro specification.

Supported schemas are records whose fields are primitives (null, boolean,
int, long, float, double, string, bytes), optionally in a union with other
primitives such as ``["null", "string"]``.  Bytes with the logical type
``decimal`` are exact numbers; other logical types are ignored, so their values
stay plain (a date is a number of days).  Anything else is refused when the schema is parsed, before any row is
read.

Ints and longs are zig-zag varints, floats and doubles little-endian IEEE
754, strings and bytes a long length then the bytes, a union a long branch
index then the branch value.  Decoding reports why a body cannot be read:
``truncated`` (the body ends before all fields are read), ``malformed``
(a bad union index, a negative length, invalid UTF-8, an over-long varint)
or ``trailing_bytes`` (bytes remain after the last field).

These functions work on one record at a time, for callers that hold one; the
DataFrame jobs decode and encode whole batches (``ledgerline.functions.avro_batch``).
"""

from __future__ import annotations

import json
import math
import re
import struct
from dataclasses import dataclass
from decimal import Decimal

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "string", "bytes")

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class SchemaError(ValueError):
    """A schema outside the supported flat-record subset."""


class DecodeError(ValueError):
    """A body that cannot be decoded; ``reason`` says why."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


@dataclass(frozen=True)
class AvroField:
    name: str
    branches: tuple[str, ...]
    union: bool
    default: object = None
    has_default: bool = False

    @property
    def nullable(self) -> bool:
        return "null" in self.branches

    @property
    def value_type(self) -> str:
        """The field's type when it holds a value (its first non-null branch)."""
        for b in self.branches:
            if b != "null":
                return b
        return "null"


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> AvroField | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None


def decimal_digits(kind: str) -> tuple[int, int] | None:
    """Precision and scale of a decimal type, written ``decimal(12,2)``; None for other types."""
    found = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
    return (int(found[1]), int(found[2])) if found else None


def _unscaled(value: Decimal) -> tuple[int, int]:
    """A decimal number as a whole number and its count of decimal places."""
    sign, digits, exponent = value.as_tuple()
    return (-1) ** sign * int("".join(map(str, digits))), -exponent


def _primitive(t) -> str:
    if isinstance(t, str) and t in PRIMITIVES:
        return t
    if isinstance(t, dict) and (t.get("type"), t.get("logicalType")) == ("bytes", "decimal") and 0 < t.get("precision", 0) <= 38:
        return f"decimal({t['precision']},{t.get('scale', 0)})"
    if isinstance(t, dict) and t.get("type") in PRIMITIVES and len(set(t) - {"type", "logicalType"}) == 0:
        return t["type"]
    raise SchemaError(f"unsupported field type {t!r}")


def parse_schema(text: str) -> AvroRecord:
    """Parse a record schema given as Avro JSON text."""
    try:
        obj = json.loads(text)
    except json.JSONDecodeError as e:
        raise SchemaError(f"schema is not JSON: {e}") from None
    if not isinstance(obj, dict) or obj.get("type") != "record" or not isinstance(obj.get("fields"), list):
        raise SchemaError("schema is not a record")
    fields = []
    for f in obj["fields"]:
        t = f.get("type")
        if isinstance(t, list):
            branches = tuple(_primitive(b) for b in t)
            if not branches or len(set(branches)) != len(branches):
                raise SchemaError(f"bad union in field {f.get('name')!r}")
            union = True
        else:
            branches = (_primitive(t),)
            union = False
        fields.append(AvroField(f["name"], branches, union, f.get("default"), "default" in f))
    return AvroRecord(obj.get("name", ""), tuple(fields))


# ---------------------------------------------------------------- decoding


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    acc = 0
    shift = 0
    n = len(buf)
    for _ in range(max_bytes):
        if pos >= n:
            raise DecodeError("truncated")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            acc &= (1 << 64) - 1
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
    raise DecodeError("malformed")


def _read(kind: str, buf: bytes, pos: int):
    if kind == "int":
        v, pos = _read_varint(buf, pos, 5)
        if v < INT_MIN or v > INT_MAX:
            raise DecodeError("malformed")
        return v, pos
    if kind == "long":
        return _read_varint(buf, pos, 10)
    if kind == "double":
        if pos + 8 > len(buf):
            raise DecodeError("truncated")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind == "float":
        if pos + 4 > len(buf):
            raise DecodeError("truncated")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if kind == "boolean":
        if pos >= len(buf):
            raise DecodeError("truncated")
        return buf[pos] == 1, pos + 1
    if kind in ("string", "bytes"):
        size, pos = _read_varint(buf, pos, 10)
        if size < 0:
            raise DecodeError("malformed")
        end = pos + size
        if end > len(buf):
            raise DecodeError("truncated")
        raw = bytes(buf[pos:end])
        if kind == "bytes":
            return raw, end
        try:
            return raw.decode("utf-8"), end
        except UnicodeDecodeError:
            raise DecodeError("malformed") from None
    if kind == "null":
        return None, pos
    if decimal_digits(kind):
        raw, pos = _read("bytes", buf, pos)
        return Decimal(f"{int.from_bytes(raw, 'big', signed=True)}e-{decimal_digits(kind)[1]}"), pos
    raise DecodeError("malformed")


def decode_body(buf: bytes, schema: AvroRecord, pos: int = 0) -> dict:
    """Decode one record body that must end exactly at the end of ``buf``."""
    out = {}
    for f in schema.fields:
        if f.union:
            idx, pos = _read_varint(buf, pos, 10)
            if idx < 0 or idx >= len(f.branches):
                raise DecodeError("malformed")
            kind = f.branches[idx]
        else:
            kind = f.branches[0]
        out[f.name], pos = _read(kind, buf, pos)
    if pos != len(buf):
        raise DecodeError("trailing_bytes")
    return out


def decode_framed(buf: bytes, writers: dict[int, AvroRecord]) -> tuple[int, dict]:
    """Decode a registry-framed payload: byte 0, 4-byte big-endian id, body."""
    if len(buf) < 5:
        raise DecodeError("truncated")
    if buf[0] != 0:
        raise DecodeError("bad_magic")
    schema_id = int.from_bytes(buf[1:5], "big", signed=True)
    schema = writers.get(schema_id)
    if schema is None:
        raise DecodeError("unknown_schema")
    return schema_id, decode_body(buf, schema, 5)


# ---------------------------------------------------------------- encoding


def _varint(value: int, out: bytearray) -> None:
    z = ((value << 1) ^ (value >> 63)) & ((1 << 64) - 1)
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _fits(kind: str, v) -> bool:
    if v is None:
        return kind == "null"
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX
    if kind == "long":
        return isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX
    if kind in ("float", "double"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "string":
        return isinstance(v, str)
    if kind == "bytes":
        return isinstance(v, (bytes, bytearray))
    if decimal_digits(kind) and isinstance(v, Decimal):
        (precision, scale), (number, places) = decimal_digits(kind), _unscaled(v)
        return places <= scale and abs(number) * 10 ** (scale - places) < 10**precision
    return False


def _write(kind: str, v, out: bytearray) -> None:
    if kind in ("int", "long"):
        _varint(int(v), out)
    elif kind == "double":
        out += struct.pack("<d", float(v))
    elif kind == "float":
        out += struct.pack("<f", float(v))
    elif kind == "boolean":
        out.append(1 if v else 0)
    elif kind == "string":
        raw = v.encode("utf-8")
        _varint(len(raw), out)
        out += raw
    elif kind == "bytes":
        _varint(len(v), out)
        out += bytes(v)
    elif decimal_digits(kind):
        number, places = _unscaled(v)
        number *= 10 ** (decimal_digits(kind)[1] - places)
        _write("bytes", number.to_bytes((number + (number < 0)).bit_length() // 8 + 1, "big", signed=True), out)


def encode_body(record: dict, schema: AvroRecord) -> bytes:
    """Encode a record (a mapping of field name to value) as a bare body.

    A field missing from the mapping takes the schema default; a value that
    no branch of its field accepts raises ``ValueError``.
    """
    out = bytearray()
    for f in schema.fields:
        if f.name in record:
            v = record[f.name]
        elif f.has_default:
            v = f.default
        else:
            raise ValueError(f"no value for field {f.name!r}")
        for i, kind in enumerate(f.branches):
            if _fits(kind, v):
                if f.union:
                    _varint(i, out)
                _write(kind, v, out)
                break
        else:
            raise ValueError(f"value {v!r} does not fit field {f.name!r}")
    return bytes(out)


def frame(schema_id: int, body: bytes) -> bytes:
    """Prefix a body with byte 0 and the 4-byte big-endian schema id."""
    return b"\x00" + int(schema_id).to_bytes(4, "big", signed=True) + body


def to_json(record: dict) -> str:
    """A decoded record as a JSON object of all its fields, in writer order."""

    def clean(v):
        if isinstance(v, float) and not math.isfinite(v):
            return str(v)
        if isinstance(v, bytes):
            return v.decode("latin-1")
        return v

    values = (format(v, "f") if isinstance(v, Decimal) else json.dumps(clean(v), ensure_ascii=False) for v in record.values())
    return "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {v}" for k, v in zip(record, values)) + "}"
