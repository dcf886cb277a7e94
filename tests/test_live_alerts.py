import datetime as dt
import random
from collections import Counter

from ledgerline.functions.avro import decode_framed, encode_body, frame, parse_schema
from ledgerline.plans import feeds
from ledgerline.sinks.batch_log import BatchLog
from ledgerline.sources.registry import load_registry
from ledgerline.sources.topics import ENVELOPE
from ledgerline.streaming import alerts as A


def expected(records, writers):
    """Alerts counted span by span; the stats table is built anew for each."""
    stats, spans = [], []
    for r in {(r.topic, r.partition, r.offset): r for r in records}.values():
        try:
            value = decode_framed(bytes(r.value), writers)[1] if r.value is not None else None
        except ValueError:
            continue
        if r.topic == "endpoint-stats" and r.key is not None:
            stats.append((r.offset, r.timestamp, r.partition, bytes(r.key), value))
        elif r.topic == "spans" and value:
            spans.append((r.timestamp, value))
    by_key = {}
    for s in sorted(stats, key=lambda s: s[:3]):
        by_key.setdefault(s[3], []).append(s)
    found = {}
    for time, span in spans:
        known = [s for s in by_key.get(str(span["endpoint_id"]).encode(), []) if s[1] <= time]
        entry = known[-1][4] if known else None
        band = "unscored"
        if entry and span["duration"] >= 0 and entry["stddev"] > 0:
            band = A.BANDS[min(3, int(abs(span["duration"] - entry["mean"]) / entry["stddev"]))]
        hour = span["span_created_at"] // 3_600_000 * 3_600_000
        counts = found.setdefault((span["endpoint_id"], hour), Counter())
        counts[band] += 1
        counts["errors"] += span["error_occurred"]
    return {k: tuple(c[n] for n in A.COUNTS) for k, c in found.items()}


def alerts_of(rows):
    hours = {(r.endpoint_id, r.timestamp - 3_600_000): tuple(r[c] for c in A.COUNTS) for r in rows}
    assert len(hours) == len(rows)
    assert all(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 == r.timestamp - 3_600_000 for r in rows)
    return hours


def test_live_alerts_equal_spans_scored_one_by_one(spark, sf001):
    reg = load_registry(spark, f"{sf001}/schema_registry.parquet")
    records = spark.read.parquet(f"{sf001}/feed_records.parquet").collect()
    assert alerts_of(A.live_alerts(spark, sf001).collect()) == expected(records, reg.writers())


def test_alerts_do_not_depend_on_batches_and_restarts(spark, sf001, scratch):
    # made-up records of few endpoints, many at the same time, in random slices of time order
    reg = load_registry(spark, f"{sf001}/schema_registry.parquet")
    writers, rng = reg.writers(), random.Random(8)
    ids = {name: reg.latest(f"{name}-value").id for name in ("spans", "endpoint-stats")}
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        endpoint, topic = rng.choice([1, 1, 1, 2, 3]), rng.choice(["spans", "spans", "endpoint-stats"])
        time = t0 + dt.timedelta(minutes=20 * rng.randrange(40))
        record = {"endpoint_id": endpoint, "mean": rng.choice([10.0, 50.0]), "stddev": rng.choice([0.0, 4.0, 20.0]), "create_timestamp": 0,
                  "application_id": 1, "host_id": 1, "domain_id": 1, "method": None, "duration": rng.randrange(-1, 90), "status_code": 200,
                  "error_occurred": rng.random() < 0.3, "span_created_at": 1_772_323_200_000 + 1000 * rng.randrange(20_000)}
        value = frame(ids[topic], encode_body(record, writers[ids[topic]]))
        if topic == "endpoint-stats" and rng.random() < 0.2:
            value = None
        rows.append((str(endpoint).encode(), value, topic, i % 2, i, time, 0))
    rng.shuffle(rows)
    rows.sort(key=lambda r: r[5])
    alerts, topic = BatchLog(f"{scratch}/alerts", A.LIVE_ALERTS), BatchLog(f"{scratch}/topic", A.PUBLISHED)
    cuts = [0, *sorted(rng.sample(range(1, 400), 5)), 400]
    for i, (first, last) in enumerate(zip(cuts, cuts[1:])):
        again = rows[: 5 * i]  # delivered before
        spark.createDataFrame(rows[first:last] + again, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        if i % 2:
            q = A.live_alerts_query(spark, f"{scratch}/feed", reg, alerts, topic, f"{scratch}/checkpoint", max_files=1, salts=2)
            q.awaitTermination()
    want = expected(spark.createDataFrame(rows, ENVELOPE).collect(), writers)
    assert alerts_of(alerts.latest(spark, ["endpoint_id", "window_start"]).collect()) == want

    # the last record published for an endpoint and hour holds the same counts
    published = {}
    for r in topic.rows(spark).orderBy("batch").collect():
        value = decode_framed(bytes(r.value), writers)[1]
        assert bytes(r.key) == str(value["endpoint_id"]).encode()
        published[value["endpoint_id"], value["timestamp"] - 3_600_000] = tuple(value[c] for c in A.COUNTS if c != "unscored")
    assert published == {k: (*v[:4], v[5]) for k, v in want.items()}
