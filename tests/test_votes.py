import pytest
from pyspark.sql import functions as F

from ledgerline.plans import votes as V
from tests.oracle import assert_same

CASES = [
    ("preference_count", V.preference_count, V.PREFERENCE_COUNT_SQL),
    ("current_preferences", V.current_preferences, V.CURRENT_PREFERENCES_SQL),
    ("vote_rejects", V.vote_rejects, V.VOTE_REJECTS_SQL),
    ("stream_to_topic", V.stream_to_topic, V.STREAM_TO_TOPIC_SQL),
    ("preference_changes", V.preference_changes, V.PREFERENCE_CHANGES_SQL),
    ("preference_count_trace", V.preference_count_trace, V.PREFERENCE_COUNT_TRACE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_vote_jobs_match_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_vote_jobs_on_odd_rows(spark, odd, name, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


# Made-up votes for the test, in order (users and choices are invented).
HAND = [
    "stephane,blue", "alice,red", "Stephane,GREEN", "alice,yellow", "bob", "bob, red", "carol,red,x",
    "dave,", ",red", "alice,red",
]


def _hand(spark):
    df = spark.createDataFrame(
        [(i, v.encode()) for i, v in enumerate(HAND)], "offset bigint, value binary"
    ).select(F.lit(0).alias("partition"), "offset", F.timestamp_seconds("offset").alias("timestamp"), "value")
    return V.valid_votes(df)


def test_trace_hand_votes(spark):
    got = [tuple(r) for r in V.count_trace(_hand(spark), bucket_rows=2).orderBy("seq", "step").collect()]
    assert got == [
        (1, 1, "blue", 1), (2, 1, "red", 1), (3, 0, "blue", 0), (3, 1, "green", 1),
        (4, 1, "red", 2), (5, 1, "red", 3), (6, 0, "red", 2), (6, 1, "red", 3),
    ]


def test_final_counts_keep_zero(spark):
    got = {r.choice: r["count"] for r in V.count_preferences(_hand(spark)).collect()}
    assert got == {"blue": 0, "green": 1, "red": 3}


def test_reject_reasons(spark):
    # made-up vote values, one for each reject reason
    vals = [None, "", "bob", "dave,", ",,", "bob, red", "a,Red"]
    df = spark.createDataFrame(
        [(i, v.encode() if v is not None else None) for i, v in enumerate(vals)], "offset bigint, value binary"
    ).select(F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), "value")
    got = [r.reason for r in V.vote_checks(df).orderBy("offset").collect()]
    assert got == ["null_value", "no_comma", "no_comma", "missing_choice", "missing_choice", "choice_not_allowed", None]


def test_changes_and_trace_across_small_buckets(spark, sf001):
    assert_same(V.preference_changes(spark, sf001, bucket_seconds=37), sf001, V.PREFERENCE_CHANGES_SQL)
    assert_same(V.preference_count_trace(spark, sf001, bucket_rows=37), sf001, V.PREFERENCE_COUNT_TRACE_SQL)


def test_changes_read_votes_once_and_split_busy_users_by_time(spark, tmp_path):
    # made-up votes: a busy user over several hours, copies, a tie in time and values that are no votes
    votes = [("busy", ["red", "blue", "Blue"][i % 3], 1200 * i) for i in range(12)] + [("calm", "red", 5), ("calm", "green", 5), ("", "blue", 9)]
    rows = [(f"{user},{choice}".encode(), i, second) for i, (user, choice, second) in enumerate(votes)] + [(None, 90, 7), (b"busy", 91, 8)]
    df = spark.createDataFrame(rows + rows[:5], "value binary, offset bigint, second int").selectExpr(
        "cast(null as binary) key", "value", "'t' topic", "0 partition", "offset", "timestamp_seconds(second) timestamp", "0 timestampType"
    )
    df.write.parquet(str(tmp_path / "vote_records.parquet"))
    found = V.preference_changes(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("busy", 12, 7, "red", "blue"), ("calm", 2, 1, "red", "green"), ("", 1, 0, "blue", "blue")}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

# made-up vote values: a few users and choices in mixed case, plus malformed values
_VALUE = st.one_of(
    st.builds(lambda u, c: f"{u},{c}", st.sampled_from(["ann", "Bob", "", "cy"]),
              st.sampled_from(["red", "Blue", "GREEN", "pink", " red", ""])),
    st.sampled_from(["", ",", "nocomma", "x,red,extra", "dan;blue"]),
    st.none(),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_VALUE, st.integers(0, 3), st.integers(0, 1)), min_size=1, max_size=25))
def test_counts_properties(spark, votes):
    rows = [(p, i, ts, v.encode() if v is not None else None) for i, (v, ts, p) in enumerate(votes)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, ts int, value binary").select(
        "partition", "offset", F.timestamp_seconds("ts").alias("timestamp"), "value"
    )
    valid = V.valid_votes(df)
    counts = {r.choice: r["count"] for r in V.count_preferences(valid).collect()}
    users = valid.select("user").distinct().count()
    assert all(c >= 0 for c in counts.values())
    assert sum(counts.values()) == users
    trace = V.count_trace(valid, bucket_rows=3).collect()
    last = {}
    for r in sorted(trace, key=lambda r: (r.seq, r.step)):
        assert r["count"] >= 0
        last[r.choice] = r["count"]
    assert last == counts


def test_distinct_voters_is_close_to_the_exact_number(spark, sf001):
    exact = V.valid_votes(V.votes(spark, sf001)).select("user").distinct().count()
    assert abs(V.distinct_voters_approx(spark, sf001).first().voters - exact) <= 0.02 * exact
