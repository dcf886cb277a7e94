"""Feed decoding jobs checked against a plain-Python reading of the same dump."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.avro import DecodeError, SchemaError, decode_body, decode_framed, encode_body, frame, parse_schema
from ledgerline.plans import endpoints as EP
from ledgerline.plans import feeds as FD
from ledgerline.sources.registry import load_registry
from tests.oracle import duck


def _records(tables_dir):
    rows = pq.read_table(f"{tables_dir}/feed_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _registry(tables_dir):
    out = {}
    for r in pq.read_table(f"{tables_dir}/schema_registry.parquet").to_pylist():
        out[r["id"]] = (r["subject"], r["version"], parse_schema(r["schema_json"]))
    return out


def _java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


@pytest.fixture(scope="module")
def brute(sf001):
    reg = _registry(sf001)
    writers = {i: s for i, (_, _, s) in reg.items()}
    raw_schema = max((v for v in reg.values() if v[0] == "endpoint-stats-raw-value"), key=lambda v: v[1])[2]
    out = {"framed": {}, "rejects": {}, "raw": {}, "records": _records(sf001), "reg": reg}
    for r in out["records"]:
        pos = (r["topic"], r["partition"], r["offset"])
        if r["value"] is None:
            continue
        try:
            if r["topic"] == "endpoint-stats-raw":
                out["raw"][pos] = decode_body(r["value"], raw_schema)
            else:
                out["framed"][pos] = decode_framed(r["value"], writers)
        except DecodeError as e:
            out["rejects"][pos] = (len(r["value"]), e.reason)
    return out


def test_framed_decode(spark, sf001, brute):
    got = {
        (r.topic, r.partition, r.offset): (r.schema_id, r.subject, r.version, json.loads(r.record))
        for r in FD.framed_records(spark, sf001).collect()
    }
    want = {
        pos: (sid, brute["reg"][sid][0], brute["reg"][sid][1], rec) for pos, (sid, rec) in brute["framed"].items()
    }
    assert got == want


def test_feed_rejects(spark, sf001, brute):
    got = {(r.topic, r.partition, r.offset): (r.length, r.reason) for r in FD.feed_rejects(spark, sf001).collect()}
    assert got == brute["rejects"]
    assert {"truncated", "bad_magic", "unknown_schema", "trailing_bytes"} <= {v[1] for v in got.values()}


def test_typed_decode_defaults(spark, sf001, brute):
    got = {(r.partition, r.offset): tuple(r)[2:] for r in FD.typed_decode(spark, sf001).collect()}
    keys = {(r["partition"], r["offset"]): r["key"] for r in brute["records"] if r["topic"] == "endpoint-stats"}
    want = {}
    for (t, p, o), (_, rec) in brute["framed"].items():
        if t == "endpoint-stats":
            k = keys[(p, o)]
            want[(p, o)] = (
                k.decode() if k is not None else None,
                rec["endpoint_id"], rec.get("mean", 0.0), rec.get("stddev", 0.0), rec.get("create_timestamp", 0),
            )
    assert got == want


def test_avro_decode_long_keys(spark, sf001, brute):
    got = {(r.partition, r.offset): tuple(r)[2:] for r in FD.avro_decode(spark, sf001).collect()}
    keys = {(r["partition"], r["offset"]): r["key"] for r in brute["records"] if r["topic"] == "endpoint-stats-raw"}
    want = {}
    for (_, p, o), rec in brute["raw"].items():
        k = keys[(p, o)]
        kl = int.from_bytes(k, "big", signed=True) if k is not None and len(k) == 8 else None
        want[(p, o)] = (kl, rec["endpoint_id"], rec["mean"], rec["stddev"], rec["create_timestamp"])
    assert got == want


def test_stats_latest(spark, sf001, brute):
    last = {}
    for r in brute["records"]:
        if r["topic"] != "endpoint-stats" or r["key"] is None:
            continue
        pos = (r["topic"], r["partition"], r["offset"])
        if r["value"] is not None and pos not in brute["framed"]:
            continue
        order = (r["offset"], r["timestamp"], r["partition"])
        k = r["key"].decode()
        if k not in last or order > last[k][0]:
            last[k] = (order, r, brute["framed"].get(pos))
    want = {}
    for k, (_, r, dec) in last.items():
        if dec is not None:
            rec = dec[1]
            want[k] = (rec["endpoint_id"], rec.get("mean", 0.0), rec.get("stddev", 0.0), rec.get("create_timestamp", 0),
                       r["partition"], r["offset"])
    got = {r.key: tuple(r)[1:] for r in FD.stats_latest(spark, sf001).collect()}
    assert got == want


def test_alert_report(spark, sf001, brute):
    got = {(r.partition, r.offset): r for r in FD.alert_report(spark, sf001).collect()}
    keys = {(r["partition"], r["offset"]): r["key"] for r in brute["records"] if r["topic"] == "endpoint-alerts"}
    want = {}
    for (t, p, o), (_, rec) in brute["framed"].items():
        if t == "endpoint-alerts" and keys[(p, o)] is not None:
            want[(p, o)] = rec
    assert set(got) == set(want)
    for pos, rec in want.items():
        r = got[pos]
        assert r.key == _java_trim(keys[pos].decode())
        assert r.endpoint_id == rec["endpoint_id"] and r.errors == rec.get("errors")
        assert r.received_at == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=rec["timestamp"])
        assert json.loads(r.raw_event) == rec


def test_stats_lookup_and_publish(spark, sf001, brute):
    got = FD.stats_lookup(spark, sf001, "4017").collect()
    assert got and all(r.key == "4017" and r.endpoint_id == 4017 for r in got)
    latest = {i: s for i, (subj, v, s) in brute["reg"].items() if subj == "endpoint-stats-value"}
    target = latest[max(latest, key=lambda i: brute["reg"][i][1])]
    for r in FD.stats_publish(spark, sf001).limit(200).collect():
        rec = decode_body(bytes(r.value), target)
        assert int.from_bytes(r.key, "big", signed=True) == rec["endpoint_id"]


def test_fanout_counts_cover_every_record(spark, sf001, brute):
    got = {r.target: r.rows for r in FD.feed_fanout(spark, sf001).collect()}
    assert sum(got.values()) == len(brute["records"])
    assert got["tombstones"] == sum(1 for r in brute["records"] if r["value"] is None)
    assert got["stats_raw"] == len(brute["raw"])


def test_hand_alerts(spark, scratch):
    # made-up alert records: one with a padded key, one with a null key, one cut short
    v2 = (
        '{"type":"record","name":"A","fields":[{"name":"endpoint_id","type":"int"},{"name":"zscore0To1","type":"long"},'
        '{"name":"zscore1To2","type":"long"},{"name":"zscore2To3","type":"long"},{"name":"zscoreAbove3","type":"long"},'
        '{"name":"errors","type":["null","long"],"default":null},{"name":"timestamp","type":"long"}]}'
    )
    s = parse_schema(v2)
    rec = {"endpoint_id": 1825, "zscore0To1": 7, "zscore1To2": 2, "zscore2To3": 1, "zscoreAbove3": 0, "errors": 1,
           "timestamp": 1526665899997}
    body = frame(15, encode_body(rec, s))
    ts = dt.datetime(2026, 3, 1)
    rows = [
        (b"\t1825 \n", body, "endpoint-alerts", 0, 0, ts, 0),
        (None, body, "endpoint-alerts", 0, 1, ts, 0),
        (b"1", body[:-2], "endpoint-alerts", 0, 2, ts, 0),
        (b"\t1825 \n", body, "endpoint-alerts", 0, 0, ts, 0),
    ]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                "timestamp timestamp, timestampType int").write.parquet(f"{scratch}/feed_records.parquet")
    spark.createDataFrame([(15, "endpoint-alerts-value", 2, v2)], "id int, subject string, version int, schema_json string"
                          ).write.parquet(f"{scratch}/schema_registry.parquet")
    utc = FD.alert_report(spark, scratch).collect()
    assert [(r.offset, r.key, r.received_at) for r in utc] == [(0, "1825", dt.datetime(2018, 5, 18, 17, 51, 39, 997000))]
    chicago = FD.alert_report(spark, scratch, zone="America/Chicago").first()
    assert chicago.received_at == dt.datetime(2018, 5, 18, 12, 51, 39, 997000)
    assert json.loads(chicago.raw_event) == rec
    fan = {r.target: r.rows for r in FD.feed_fanout(spark, scratch).collect()}
    assert fan == {"alerts": 1, "rejects": 2, "spans": 0, "stats": 0, "stats_raw": 0, "tombstones": 0}
    with pytest.raises(ValueError):
        FD.select_feed(spark, scratch, "Metrics")


def test_fanout_rerun_is_a_no_op(spark, sf0001, scratch):
    first = {r.target: r.rows for r in FD.fan_out(spark, sf0001, f"{scratch}/fan").collect()}
    again = {r.target: r.rows for r in FD.fan_out(spark, sf0001, f"{scratch}/fan").collect()}
    assert first == again
    runs = [p for p in __import__("os").listdir(f"{scratch}/fan") if p.startswith("run=")]
    assert len(runs) == 1
    alerts = spark.read.parquet(f"{scratch}/fan/{runs[0]}/alerts")
    assert alerts.count() == first["alerts"]


def test_lookup_counts_rejects(spark, sf001, brute):
    hist, obs = FD.lookup_stats(spark, sf001, "4017")
    n = hist.count()
    keys = {(r["partition"], r["offset"]): r["key"] for r in brute["records"] if r["topic"] == "endpoint-stats"}
    bad = sum(1 for (t, p, o) in brute["rejects"] if t == "endpoint-stats" and keys[(p, o)] == b"4017")
    assert n > 0 and obs.get["rejects"] == bad


def test_other_schemas_in_the_registry_change_nothing(spark, sf0001, scratch):
    # a made-up registry of many more schemas; two of them type one field differently
    os.symlink(f"{sf0001}/feed_records.parquet", f"{scratch}/feed_records.parquet")
    own = pq.read_table(f"{sf0001}/schema_registry.parquet")
    schema = '{"type":"record","name":"r","fields":[{"name":"mean","type":"%s"}]}'
    more = [{"id": 10_000 + i, "subject": f"other-{i}", "version": 1, "schema_json": schema % ("string" if i % 2 else "int")} for i in range(20_000)]
    pq.write_table(pa.concat_tables([own, pa.Table.from_pylist(more, own.schema)]), f"{scratch}/schema_registry.parquet")

    def rows_and_plan(folder):
        df = FD.framed_records(spark, folder)
        return sorted(map(tuple, df.collect())), len(df._jdf.queryExecution().optimizedPlan().toString())

    (rows, plan), (want, own_plan) = rows_and_plan(scratch), rows_and_plan(sf0001)
    assert rows == want and rows
    assert abs(plan - own_plan) < 0.1 * own_plan


def test_a_needed_schema_that_is_not_supported_is_named(spark, sf0001, scratch):
    table = pq.read_table(f"{sf0001}/schema_registry.parquet").to_pylist()
    table[0]["schema_json"] = '{"type":"record","name":"r","fields":[{"name":"x","type":{"type":"array","items":"int"}}]}'
    pq.write_table(pa.Table.from_pylist(table), f"{scratch}/schema_registry.parquet")
    with pytest.raises(SchemaError, match=str(table[0]["id"])):
        load_registry(spark, f"{scratch}/schema_registry.parquet", spark.createDataFrame([(table[0]["id"],)], "id int"))


def _topic(brute, topic):
    """Decoded records of one topic with their keys: (partition, offset) to (key, record)."""
    keys = {(r["partition"], r["offset"]): r["key"] for r in brute["records"] if r["topic"] == topic}
    return {(p, o): (keys[p, o], rec) for (t, p, o), (_, rec) in brute["framed"].items() if t == topic}


@pytest.mark.parametrize("kind,topic", [("Span", "spans"), ("Stats", "endpoint-stats"), ("Alerts", "endpoint-alerts")])
def test_feed_select_values(spark, sf001, brute, kind, topic):
    got = {(r.partition, r.offset): (r.kind, r.key, json.loads(r.record)) for r in FD.feed_select(spark, sf001, kind).collect()}
    assert got == {pos: (kind, k.decode() if k is not None else None, rec) for pos, (k, rec) in _topic(brute, topic).items()}
    assert got


def test_span_report_values(spark, sf001, brute):
    rows = FD.span_report(spark, sf001).withColumn("span_created_at", F.unix_millis("span_created_at")).collect()
    got = {(r.partition, r.offset): r.asDict() for r in rows}
    want = {
        (p, o): {"partition": p, "offset": o, **{f.name: rec[f.name] for f in FD.SPAN_FIELDS}}
        for (p, o), (_, rec) in _topic(brute, "spans").items()
    }
    assert got == want and got


def test_alert_daily_summary_values(spark, sf001, brute):
    want = {}
    for key, rec in _topic(brute, "endpoint-alerts").values():
        if key is not None:
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=rec["timestamp"])).date()
            row = want.setdefault((rec["endpoint_id"], day), [0, 0, 0, 0, 0, None, 0])
            for i, name in enumerate(("zscore0To1", "zscore1To2", "zscore2To3", "zscoreAbove3"), 1):
                row[i] += rec[name]
            row[0] += 1
            if rec.get("errors") is None:
                row[6] += 1
            else:
                row[5] = (row[5] or 0) + rec["errors"]
    got = {(r.endpoint_id, r.day): list(r)[2:] for r in FD.alert_daily_summary(spark, sf001).collect()}
    assert got == want and got


def test_dual_feed_values(spark, sf001, brute):
    rows = FD.dual_feed(spark, sf001, start={0: 50}).collect()
    spans = {(r.partition, r.offset): json.loads(r.value) for r in rows if r.feed == "span"}
    assert spans == {(p, o): rec for (p, o), (_, rec) in _topic(brute, "spans").items() if p != 0 or o >= 50}
    current = {r.key: (r.endpoint_id, r.partition, r.offset) for r in FD.stats_latest(spark, sf001).collect()}
    assert {r.key: (json.loads(r.value)["endpoint_id"], r.partition, r.offset) for r in rows if r.feed == "stats"} == current
    assert spans and current


def test_stats_reconcile_values(spark, sf001):
    con = duck(sf001)
    computed = {
        e: (m, s)
        for e, m, s in con.execute(
            "SELECT endpoint_id, avg(duration) FILTER (duration >= 0), stddev_samp(duration) FILTER (duration >= 0) FROM span_facts GROUP BY 1"
        ).fetchall()
    }
    published = {}
    for r in FD.stats_latest(spark, sf001).collect():
        order = (r.offset, r.partition)
        if r.endpoint_id not in published or order > published[r.endpoint_id][0]:
            published[r.endpoint_id] = (order, r.mean, r.stddev)
    rows = {r.endpoint_id: r for r in EP.stats_reconcile(spark, sf001).collect()}
    assert set(rows) == set(computed) | set(published)
    for e, r in rows.items():
        assert r.status == ("both" if e in computed and e in published else "published_only" if e in published else "computed_only")
        assert (r.published_mean, r.published_stddev) == (published[e][1:] if e in published else (None, None))
        assert (r.computed_mean, r.computed_stddev) == (pytest.approx(computed[e]) if e in computed else (None, None))
