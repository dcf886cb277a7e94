import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.joins import counted_between_changes, join_asof


# A made-up changelog: (offset, key, value), a null value deletes.
CHANGELOG = [(0, "a", "1"), (1, "b", "2"), (2, "a", "3"), (3, "b", None), (4, None, "9"), (5, "c", None), (6, "c", "4")]


def test_a_hot_keyword_is_matched_across_time_buckets(spark):
    # made-up history: one keyword set and deleted every minute, out of log order now and then
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(3)
    changes = [("k", i, i + rng.choice([0, 0, 300]), 0, rng.choice(["1", None])) for i in range(400)]
    asked = [(i, "k", rng.randrange(-60, 60 * 420)) for i in range(500)] + [(999, "never", 5)]
    table = spark.createDataFrame([(k, o, t0 + dt.timedelta(minutes=m), p, v) for k, o, m, p, v in changes], "word string, offset long, timestamp timestamp, partition int, value string")
    records = spark.createDataFrame([(i, w, t0 + dt.timedelta(seconds=s)) for i, w, s in asked], "id int, word string, timestamp timestamp")
    want = set()
    for i, word, second in asked:
        held = max(((o, v) for k, o, m, _, v in changes if k == word and m * 60 <= second), default=(0, None), key=lambda x: x[0])
        if held[1]:
            want.add(i)
    for bucket_seconds in (600, 10**9):
        got = join_asof(records, table, "word", "timestamp", ["offset", "timestamp", "partition"], "value", bucket_seconds)
        assert {r.id for r in got.collect()} == want and want


def test_records_between_changes_count_together(spark):
    # made-up history: two common words, of which one changes now and then, and rows without a word or a time
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(5)
    at = lambda second: t0 + dt.timedelta(seconds=second)
    said = [(rng.choice(["busy", "calm", "never"]), at(rng.randrange(7200))) for _ in range(3000)] + [("busy", at(600)), (None, at(5)), ("busy", None)]
    changes = [("calm", 0, at(-9), 0, "1")] + [("busy", (7 * i) % 12, at(600 * i), 0, "1" if i % 3 else None) for i in range(12)] + [("busy", 50, None, 0, "1")]
    records = spark.createDataFrame(said, "word string, timestamp timestamp")
    table = spark.createDataFrame(changes, "word string, offset long, timestamp timestamp, partition int, value string")
    counts = counted_between_changes(records, table, "word", "timestamp", "n")
    assert {r.word: r["count"] for r in counts.groupBy("word").count().collect()} == {"busy": 13, "calm": 2, "never": 2, None: 1}
    order = ["offset", "timestamp", "partition"]
    each = join_asof(records, table, "word", "timestamp", order, "value").groupBy("word").agg(F.count("*").alias("n"))
    together = join_asof(counts, table, "word", "timestamp", order, "value").groupBy("word").agg(F.sum("n").alias("n"))
    assert set(map(tuple, together.collect())) == set(map(tuple, each.collect())) != set()
