import json
import os
import random
import shutil

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.functions import avro_batch as B
from ledgerline.functions.avro import DecodeError, decode_body, decode_framed, encode_body, frame, parse_schema
from ledgerline.functions.avro_resolution import INCOMPATIBLE, MISSING_FIELD, Resolution
from ledgerline.plans import feeds
from ledgerline.sources.registry import load_registry


def schema(**fields):
    """A record schema; a tuple gives a type and its default."""
    own = [{"name": n, "type": t[0], "default": t[1]} if isinstance(t, tuple) else {"name": n, "type": t} for n, t in fields.items()]
    return parse_schema(json.dumps({"type": "record", "name": "R", "fields": own}))


WRITER = schema(a="int", gone="string", b=["null", "long"], c=["string", "int"], d="float", e="bytes")


@pytest.mark.parametrize("reader, change, unfit", [
    (schema(e="bytes", a="long", b=["null", "long"], d="double", new=(["null", "string"], None), n=("int", 7)), lambda r: {**r, "new": None, "n": 7}, None),
    (schema(a=["null", "double"], c=["int", "string"], t=("string", "é"), x=("bytes", "\xff")), lambda r: {**r, "a": float(r["a"]), "t": "é", "x": b"\xff"}, None),
    (schema(b="long"), lambda r: r, (INCOMPATIBLE, lambda r: r["b"] is None)),
    (schema(c="string"), lambda r: r, (INCOMPATIBLE, lambda r: isinstance(r["c"], int))),
    (schema(e="string"), lambda r: {"e": r["e"].decode("utf-8", "replace")}, (INCOMPATIBLE, lambda r: r["e"] == b"\xff")),
    (schema(a="boolean"), lambda r: r, (INCOMPATIBLE, lambda r: True)),
    (schema(a="int", other="int"), lambda r: r, (MISSING_FIELD, lambda r: True)),
])
def test_records_resolve_like_one_by_one(reader, change, unfit):
    rng = random.Random(1)
    records = [
        {"a": rng.randrange(-9, 9), "gone": "x" * rng.randrange(99), "b": rng.choice([None, 2**40]), "c": rng.choice(["", "ü", 5]),
         "d": 0.5, "e": rng.choice([b"", b"abc", b"\xff"])} for _ in range(50)
    ]
    bodies = [encode_body(r, WRITER) for r in records]
    bodies[3] = bodies[3][:-1]
    cursors = B.Cursors(pa.array([b"skipped", *bodies], pa.binary()))
    found, misfits = Resolution(WRITER, reader).rewritten(cursors, np.arange(1, 51), b"H")
    rejected = {int(i): reason for reason, rows in misfits.items() for i in rows}
    for i, record in enumerate(records, 1):
        if i == 4:
            assert B.REASONS[cursors.reason[i]] == "truncated" and i not in rejected
        elif unfit and unfit[1](record):
            assert rejected[i] == unfit[0]
        else:
            assert i not in rejected
            want = {k: v for k, v in change(record).items() if k in reader.names}
            assert found[i].as_py() == b"H" + encode_body(want, reader)
            assert decode_body(found[i].as_py()[1:], reader) == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feeds_are_upgraded_record_by_record(spark, scratch, tables):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    reg = load_registry(spark, f"{tables}/schema_registry.parquet")
    writers, want, rejects = reg.writers(), {}, {}
    for r in spark.read.parquet(f"{tables}/feed_records.parquet").where("topic != 'endpoint-stats-raw'").collect():
        place, target = (r.topic, r.partition, r.offset), reg.latest(f"{r.topic}-value")
        value = bytes(r.value) if r.value is not None else None
        try:
            if value is not None:
                used, record = decode_framed(value, writers)
                if used != target.id:
                    value = frame(target.id, encode_body({k: v for k, v in record.items() if k in target.schema.names}, target.schema))
            want[place] = (r.timestamp, r.key, value)
        except DecodeError as e:
            rejects[place] = (r.value, e.reason)
        except ValueError:
            rejects[place] = (r.value, MISSING_FIELD)
    found = feeds.upgrade_feeds(spark, tables, f"{scratch}/once")
    rows = found.collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want and len(rows) == len(want)
    assert len({v for *_, v in want.values()}) > 100 and rejects
    quarantine = spark.read.parquet(f"{scratch}/once/outcome=rejected")
    assert {(r.topic, r.partition, r.offset): (r.value, r.reason) for r in quarantine.collect()} == rejects

    # a second run over the result changes no byte
    os.makedirs(f"{scratch}/again")
    shutil.copy(f"{tables}/schema_registry.parquet", f"{scratch}/again")
    found.selectExpr("key", "value", "topic", "partition", "offset", "timestamp", "0 AS timestampType").write.parquet(f"{scratch}/again/feed_records.parquet")
    again = feeds.upgrade_feeds(spark, f"{scratch}/again", f"{scratch}/twice").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in again} == want


def test_a_key_search_reads_its_own_topic_and_key(spark, sf001, capsys, monkeypatch):
    seen = []
    load = feeds.load_registry
    monkeypatch.setattr(feeds, "load_registry", lambda s, path, used, subjects: seen.append(used) or load(s, path, used, subjects))
    feeds.stats_lookup(spark, sf001)
    feeds.avro_decode(spark, sf001)
    seen[0].explain()
    plan = capsys.readouterr().out
    assert "EqualTo(topic,endpoint-stats)" in plan and "EqualTo(key," in plan
    assert seen[1] is None
