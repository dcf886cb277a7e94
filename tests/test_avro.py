import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerline.functions.avro import DecodeError, decode_body, decode_framed, encode_body, frame, parse_schema

STATS = parse_schema(
    '{"type":"record","name":"S","fields":[{"name":"endpoint_id","type":"int"},'
    '{"name":"mean","type":"double","default":0.0},{"name":"stddev","type":"double","default":0.0},'
    '{"name":"create_timestamp","type":"long","logicalType":"timestamp-millis","default":0}]}'
)

# Bodies written by the Avro Java library for three made-up stats records.
KNOWN = [
    ((1825, 3964182.009408734, 1631807.3477960108, 1526665899997), "c21c2e4e34018b3e4e41cc2809593fe63841babf87c6ee58"),
    ((6163, 1.5, 0.5, 1), "a660000000000000f83f000000000000e03f02"),
    ((-1, 0.0, 0.0, 0), "010000000000000000000000000000000000"),
]


@pytest.mark.parametrize("values,hexbody", KNOWN)
def test_known_bodies(values, hexbody):
    rec = dict(zip(STATS.names, values))
    assert encode_body(rec, STATS).hex() == hexbody
    assert decode_body(bytes.fromhex(hexbody), STATS) == rec


def test_defaults_fill_missing_fields():
    assert encode_body({"endpoint_id": -1}, STATS).hex() == KNOWN[2][1]


def test_framed_and_rejects():
    body = bytes.fromhex(KNOWN[1][1])
    sid, rec = decode_framed(frame(1, body), {1: STATS})
    assert sid == 1 and rec["endpoint_id"] == 6163
    cases = {
        b"\x00\x00\x00": "truncated",
        b"\x01" + frame(1, body)[1:]: "bad_magic",
        frame(2, body): "unknown_schema",
        frame(1, body[:-3]): "truncated",
        frame(1, body + b"\x00"): "trailing_bytes",
    }
    for buf, reason in cases.items():
        with pytest.raises(DecodeError) as e:
            decode_framed(buf, {1: STATS})
        assert e.value.reason == reason
    # a framed record read as a bare body does not end where the payload ends
    with pytest.raises(DecodeError):
        decode_body(frame(1, body), STATS)


def test_union_and_string_errors():
    s = parse_schema('{"type":"record","name":"A","fields":[{"name":"m","type":["null","string"]}]}')
    assert decode_body(b"\x00", s) == {"m": None}
    assert decode_body(b"\x02\x06GET", s) == {"m": "GET"}
    for bad in (b"\x04", b"\x02\x01", b"\x02\x04\xff\xfe"):
        with pytest.raises(DecodeError) as e:
            decode_body(bad, s)
        assert e.value.reason == "malformed"


def test_unsupported_schema_refused():
    with pytest.raises(ValueError):
        parse_schema('{"type":"record","name":"A","fields":[{"name":"m","type":{"type":"array","items":"int"}}]}')


@given(
    st.integers(-(2**31), 2**31 - 1),
    st.floats(allow_nan=False),
    st.floats(allow_nan=False),
    st.integers(-(2**63), 2**63 - 1),
)
def test_round_trip(e, m, s, t):
    rec = {"endpoint_id": e, "mean": m, "stddev": s, "create_timestamp": t}
    assert decode_body(encode_body(rec, STATS), STATS) == rec


SPAN = parse_schema(
    '{"type":"record","name":"Span","fields":[{"name":"endpoint_id","type":"int"},{"name":"application_id","type":"long"},'
    '{"name":"method","type":["null","string"],"default":null},{"name":"error_occurred","type":"boolean"},'
    '{"name":"span_created_at","type":"long"}]}'
)


@given(st.binary(max_size=40))
def test_random_bytes_give_a_reason_not_a_crash(buf):
    schemas = {1: STATS, 11: SPAN}
    try:
        decode_framed(buf, schemas)
    except DecodeError as e:
        assert e.reason in {"truncated", "bad_magic", "unknown_schema", "malformed", "trailing_bytes"}
    try:
        decode_body(buf, SPAN)
    except DecodeError as e:
        assert e.reason in {"truncated", "malformed", "trailing_bytes"}
