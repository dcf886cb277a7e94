import pytest
from pyspark.sql import functions as F

from ledgerline.functions.avro import encode_body, frame, parse_schema
from ledgerline.operators.payloads import with_encoded
from ledgerline.plans import spans as S
from tests.oracle import assert_same

CASES = [
    ("jdbc_scan", S.jdbc_scan, S.JDBC_SCAN_SQL),
    ("publish_audit", S.publish_audit, S.PUBLISH_AUDIT_SQL),
    ("endpoint_baselines", S.endpoint_baselines, S.ENDPOINT_BASELINES_SQL),
    ("zscore_bands", S.zscore_bands, S.ZSCORE_BANDS_SQL),
    ("alert_build", S.alert_build, S.ALERT_BUILD_SQL),
    ("anomaly_scores", S.anomaly_scores, S.ANOMALY_SCORES_SQL),
    ("span_hourly_summary", S.span_hourly_summary, S.SPAN_HOURLY_SUMMARY_SQL),
    ("status_code_distribution", S.status_code_distribution, S.STATUS_CODE_DISTRIBUTION_SQL),
    ("host_load", S.host_load, S.HOST_LOAD_SQL),
    ("error_rate_by_endpoint", S.error_rate_by_endpoint, S.ERROR_RATE_BY_ENDPOINT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_span_jobs_match_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql, places=6) > 0


@pytest.mark.parametrize("name,job,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_span_jobs_on_odd_rows(spark, odd, name, job, sql):
    assert assert_same(job(spark, odd), odd, sql, places=6) > 0


def _table_prefix(spark, src, dst, upto):
    spark.read.parquet(f"{src}/span_facts.parquet").where(f"span_id <= {upto}").write.parquet(
        f"{dst}/span_facts.parquet"
    )
    spark.read.parquet(f"{src}/schema_registry.parquet").write.parquet(f"{dst}/schema_registry.parquet")


def test_incremental_runs_cover_the_table_once(spark, sf001, scratch):
    from ledgerline.functions.avro import decode_framed
    from ledgerline.sources.registry import load_registry

    ids = [r.span_id for r in spark.read.parquet(f"{sf001}/span_facts.parquet").select("span_id").collect()]
    ids.sort()
    cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1]]
    state = f"{scratch}/state"
    for i, cut in enumerate(cuts):
        _table_prefix(spark, sf001, f"{scratch}/t{i}", cut)
        S.export_increment(spark, f"{scratch}/t{i}", state)
        if i == 0:
            # a run that wrote records but never committed its mark is ignored
            S.export_outcomes(spark, spark.read.parquet(f"{scratch}/t0/span_facts.parquet"), f"{scratch}/t0").write.partitionBy(
                "outcome"
            ).parquet(f"{state}/runs/run=crashed")
    S.export_increment(spark, f"{scratch}/t2", state)
    got = S.committed_exports(spark, state)
    full = S.span_export(spark, sf001)
    assert got.count() == got.select("span_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    marks = spark.read.parquet(f"{state}/marks").collect()
    assert sum(m.rows_read for m in marks) == len(ids)


def test_exported_bytes_decode_to_coerced_rows(spark, sf001):
    from ledgerline.functions.avro import decode_framed
    from ledgerline.sources.registry import load_registry

    reg = load_registry(spark, f"{sf001}/schema_registry.parquet")
    got = {}
    for r in S.span_export(spark, sf001).collect():
        assert r.key is None
        sid, rec = decode_framed(bytes(r.value), reg.writers())
        assert reg.entries[sid].subject == "spans-value"
        got[r.span_id] = tuple(rec.values())
    con = __import__("tests.oracle", fromlist=["duck"]).duck(sf001)
    want = con.execute(
        """SELECT span_id, coalesce(endpoint_id, 0), coalesce(application_id, 0), coalesce(host_id, 0),
                  coalesce(domain_id, 0), method, coalesce(duration, 0), coalesce(status_code, 0),
                  coalesce(error_occurred = 1, false), epoch_us(span_created_at) // 1000
           FROM span_facts WHERE span_created_at IS NOT NULL"""
    ).fetchall()
    assert got == {w[0]: tuple(w[1:]) for w in want}


def test_hours_and_days_do_not_depend_on_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same(S.span_hourly_summary(spark, sf001), sf001, S.SPAN_HOURLY_SUMMARY_SQL)
        assert_same(S.host_load(spark, sf001), sf001, S.HOST_LOAD_SQL)
        assert_same(S.alert_build(spark, sf001), sf001, S.ALERT_BUILD_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exports_take_rows_from_elsewhere(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/span_facts.parquet").where("span_id % 2 = 0").repartition(3)
    own = S.published(spark, S.export_spans(spark, sf0001, f"{scratch}/own", source=rows))
    whole = S.published(spark, S.export_spans(spark, sf0001, f"{scratch}/whole", num_partitions=None))
    want = {tuple(r) for r in whole.where("span_id % 2 = 0").collect()}
    assert {tuple(r) for r in own.collect()} == want and want
    first = S.export_increment(spark, sf0001, f"{scratch}/state", source=rows.where("span_id < 200"))
    second = S.export_increment(spark, sf0001, f"{scratch}/state", source=rows)
    assert {r.span_id for r in first.collect()} | {r.span_id for r in second.collect()} == {r[0] for r in want}


def test_rows_filtered_by_outcome_are_encoded_once(spark, sf0001):
    records = S.export_outcomes(spark, S.spans(spark, sf0001), sf0001).where("outcome = 'published'")
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("unhex(") == 1


def test_columns_of_other_types_are_converted_when_encoded(spark):
    schema = parse_schema('{"type":"record","name":"A","fields":[{"name":"n","type":["null","int"]},{"name":"t","type":"string"}]}')
    # made-up numbers, the last of which is no int
    rows = [(5, "a"), (None, ""), (7, None), (2**40, "b")]
    for kind in ("bigint", "decimal(20,0)", "string"):
        df = spark.createDataFrame(rows, "n bigint, t string").withColumn("n", F.col("n").cast(kind))
        got = [r.v and bytes(r.v) for r in with_encoded(df, ["n", "t"], schema, "v", 3).collect()]
        assert got == [frame(3, encode_body({"n": n, "t": t}, schema)) for n, t in rows[:2]] + [None, None]
