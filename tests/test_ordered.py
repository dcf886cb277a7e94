from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.ordered import bucket_of, global_sequence, with_previous, with_running


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=40),
    st.integers(1, 7),
)
def test_previous_and_running_match_python(spark, rows, bucket_rows):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, pos bigint, v int").withColumn("_b", bucket_of("pos", bucket_rows))
    prev = {(r.k, r.pos): (r.prev_exists, r.prev_v) for r in with_previous(df, ["k"], ["pos"], "_b", ["v"]).collect()}
    assert prev == {(r.k, r.pos): (r.prev_exists, r.prev_v) for r in with_previous(df, ["k"], ["pos"], None, ["v"]).collect()}
    run_sum = {(r.k, r.pos): r.s for r in with_running(df, ["k"], ["pos"], "_b", "v", "s").collect()}
    run_max = {(r.k, r.pos): r.m for r in with_running(df, ["k"], ["pos"], "_b", "v", "m", how="max", inclusive=False).collect()}
    seen: dict[str, list[int]] = {}
    for k, pos, v in data:
        before = seen.setdefault(k, [])
        assert prev[(k, pos)] == ((True, before[-1]) if before else (False, None))
        assert run_sum[(k, pos)] == sum(before) + v
        assert run_max[(k, pos)] == (max(before) if before else None)
        before.append(v)


def test_global_sequence_numbers_in_order(spark):
    df = spark.range(0, 5000, 1, 7).select(F.col("id"), (F.col("id") * 7919 % 5000).alias("key"))
    got = global_sequence(df, ["key"]).collect()
    assert sorted(r.seq for r in got) == list(range(1, 5001))
    assert all(r.seq == r.key + 1 for r in got)
