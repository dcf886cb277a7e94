from collections import defaultdict

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerline.plans import endpoints as EP
from tests.oracle import duck


def _durations(tables_dir):
    con = duck(tables_dir)
    rows = con.execute(
        "SELECT endpoint_id, list(duration ORDER BY duration) FROM span_facts WHERE duration >= 0 GROUP BY 1"
    ).fetchall()
    return {e: d for e, d in rows}


def test_quantiles_within_rank_bounds(spark, sf001):
    exact = _durations(sf001)
    got = EP.span_duration_quantiles(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        ds = exact[r.endpoint_id]
        n = len(ds)
        assert r.timed == n
        for q, v in zip(EP.QUANTILES, (r.p50, r.p95, r.p99)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks, (r.endpoint_id, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_hosts_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("SELECT endpoint_id, count(DISTINCT host_id) FROM span_facts GROUP BY 1").fetchall())
    for r in EP.distinct_hosts_approx(spark, sf001).collect():
        e = exact[r.endpoint_id]
        assert (r.hosts == 0) if e == 0 else abs(r.hosts - e) <= 0.05 * e


def test_sample_sizes_and_membership(spark, sf001):
    con = duck(sf001)
    sizes = dict(con.execute("SELECT endpoint_id, count(*) FROM span_facts GROUP BY 1").fetchall())
    got = EP.span_sample_by_endpoint(spark, sf001, m=10, seed=3)
    ids = spark.read.parquet(f"{sf001}/span_facts.parquet").select("span_id", "endpoint_id")
    assert got.join(ids, ["span_id", "endpoint_id"], "left_anti").count() == 0
    rows = got.collect()
    assert len({r.span_id for r in rows}) == len(rows)
    per = defaultdict(int)
    for r in rows:
        per[r.endpoint_id] += 1
    assert per == {e: min(n, 10) for e, n in sizes.items()}


def test_sample_is_uniform_within_a_hot_key(spark):
    # one key of 400 rows, drawn 40 at a time under 30 seeds: each row's draw rate is near 0.1
    df = spark.range(400).select(F.col("id").alias("span_id"), F.lit(1).alias("endpoint_id"))
    hits = defaultdict(int)
    for seed in range(30):
        for r in EP.sample_per_key(df, "endpoint_id", "span_id", 40, seed).collect():
            hits[r.span_id] += 1
    rates = [hits[i] / 30 for i in range(400)]
    assert abs(sum(rates) / 400 - 0.1) < 1e-9
    # about 0.9^30 * 400 = 17 rows are never drawn when every row has the same chance
    assert max(rates) < 0.4 and sum(1 for r in rates if r == 0) < 40


def test_sample_is_the_lowest_priorities_even_when_short(spark):
    # oversample 0 forces the first cut to miss rows, so the redo path must complete every key
    from pyspark.sql import Window

    df = spark.range(3000).select(F.col("id").alias("span_id"), (F.col("id") % 7).cast("int").alias("endpoint_id"))
    got = EP.sample_per_key(df, "endpoint_id", "span_id", 30, 5, oversample=0.0)
    u = F.pmod(F.xxhash64("span_id", F.lit(5)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    want = df.withColumn("_r", F.row_number().over(Window.partitionBy("endpoint_id").orderBy(u, "span_id"))).where(
        "_r <= 30").select("span_id", "endpoint_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _components_brute(tables_dir):
    con = duck(tables_dir)
    eps = [r[0] for r in con.execute("SELECT DISTINCT endpoint_id FROM span_facts").fetchall()]
    edges = con.execute("SELECT DISTINCT endpoint_id, host_id FROM span_facts WHERE host_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    for e, h in edges:
        a, b = find(("e", e)), find(("h", h))
        if a != b:
            parent[a] = b
    comp_min = {}
    for e in eps:
        r = find(("e", e))
        comp_min[r] = min(comp_min.get(r, e), e)
    hosts = defaultdict(set)
    for e, h in edges:
        hosts[find(("e", e))].add(h)
    return {e: (comp_min[find(("e", e))], len(hosts[find(("e", e))])) for e in eps}


def test_components_match_union_find(spark, sf001):
    want = _components_brute(sf001)
    got = {r.endpoint_id: (r.component, r.hosts) for r in EP.host_endpoint_components(spark, sf001).collect()}
    assert got == want


def test_clusters_cover_every_endpoint(spark, sf001):
    out = EP.endpoint_clusters(spark, sf001)
    n = spark.read.parquet(f"{sf001}/span_facts.parquet").select("endpoint_id").distinct().count()
    assert out.count() == n
    assert 1 < out.select("cluster").distinct().count() <= 4


def test_classifier_runs_on_tables(spark, sf001):
    r = EP.error_classifier(spark, sf001).first()
    assert r.train_rows > r.test_rows > 0
    assert 0.0 <= r.test_auc <= 1.0


def test_classifier_learns_a_planted_signal(spark):
    # made-up spans: long durations and one endpoint fail far more often
    rows = []
    for i in range(6000):
        slow = i % 3 == 0
        ep = 7 if i % 10 == 0 else 1 + i % 5
        err = 1 if (slow and i % 4 != 0) or (ep == 7 and i % 2 == 0) else (1 if i % 23 == 0 else 0)
        rows.append((i, ep, 100 + i % 9, "get" if i % 2 else " Post", 5000 + i % 50 if slow else 20 + i % 30, err))
    rows.append((6000, 1, None, None, None, 2))
    rows.append((6001, 1, None, "", -1, None))
    df = spark.createDataFrame(
        rows, "span_id bigint, endpoint_id int, host_id int, method string, duration int, error_occurred int"
    )
    # a session that has observed a metric can still score with a fitted model
    seen = Observation()
    assert df.observe(seen, F.count(F.lit(1)).alias("n")).count() == seen.get["n"] == len(rows)
    r = EP.train_error_model(df).first()
    assert r.test_auc > 0.8
    assert r.test_accuracy > r.majority_accuracy


def test_reconcile_sides(spark, sf001):
    out = EP.stats_reconcile(spark, sf001)
    statuses = {r.status for r in out.select("status").distinct().collect()}
    assert statuses <= {"both", "published_only", "computed_only"} and "both" in statuses
    assert out.count() == out.select("endpoint_id").distinct().count()


def test_alert_reconcile_round_trip(spark, sf0001, scratch):
    from ledgerline.plans import spans as S

    built = S.build_alerts(spark, sf0001, f"{scratch}/alerts")
    recs = spark.read.parquet(f"{scratch}/alerts/records")
    # the rebuilt alerts published as a made-up alert topic dump
    dump = recs.select(
        "key", "value", F.lit("endpoint-alerts").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    dump.write.parquet(f"{scratch}/t/feed_records.parquet")
    spark.read.parquet(f"{sf0001}/span_facts.parquet").write.parquet(f"{scratch}/t/span_facts.parquet")
    spark.read.parquet(f"{sf0001}/schema_registry.parquet").write.parquet(f"{scratch}/t/schema_registry.parquet")
    out = EP.alert_reconcile(spark, f"{scratch}/t")
    assert out.count() == built.count()
    assert out.where("status = 'both' AND matches").count() == built.count()


def test_alert_reconcile_on_tables(spark, sf001):
    out = EP.alert_reconcile(spark, sf001)
    assert out.count() == out.select("endpoint_id", "window_start").distinct().count()
    assert {r.status for r in out.select("status").distinct().collect()} <= {"both", "published_only", "built_only"}


def test_components_on_a_long_chain_and_a_star(spark):
    from ledgerline.operators.graph import components

    chain = [(i, i + 1) for i in range(1, 300)]
    star = [(1000, 1000 + k) for k in range(1, 200)]
    edges = spark.createDataFrame(chain + star + [(5000, 5000)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 301))
    assert all(got[1000 + k] == 1000 for k in range(0, 200))
    assert got.get(5000, 5000) == 5000
