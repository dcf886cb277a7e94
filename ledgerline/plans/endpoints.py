"""Endpoint analytics over the span table: sketches, sampling, graphs and models.

Approximate aggregates use Spark's mergeable sketches (quantile summaries,
HyperLogLog++), which aggregate partially on every task, so an endpoint with
a large share of the spans adds one small sketch per task to the shuffle.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans import feeds
from ledgerline.plans.feeds import stats_latest
from ledgerline.plans.spans import BANDS, baselines, hourly_alerts, is_error, spans, usable
from ledgerline.operators.graph import components
from ledgerline.session import ensure_checkpoint_dir, run_folder

QUANTILES = (0.50, 0.95, 0.99)


def span_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of usable duration per endpoint.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most n / ``accuracy``.
    """
    df = spans(spark, tables_dir).where(usable())
    q = df.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("timed"),
        F.percentile_approx("duration", list(QUANTILES), accuracy).alias("p"),
    )
    return q.select(
        "endpoint_id", "timed", *[F.col("p")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def distinct_hosts_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct non-null hosts per endpoint (HyperLogLog++)."""
    return spans(spark, tables_dir).groupBy("endpoint_id").agg(F.approx_count_distinct("host_id", rsd).alias("hosts"))


def sample_per_key(df: DataFrame, key: str, row_id: str, m: int, seed: int, oversample: float = 2.0) -> DataFrame:
    """Up to ``m`` rows per key, drawn uniformly without replacement.

    Each row gets a pseudo-random priority u in [0, 1) from a hash of its id
    and the seed; a key's sample is its ``m`` rows of lowest priority.  No
    task ever ranks a whole key: the rows of a key with n rows are first cut
    to those with u below about ``oversample * m / n`` (a filter after a
    join with the per-key counts), and only those candidates are ranked.  A
    key left with fewer than min(n, m) candidates (rare) is drawn again with
    a threshold four times wider, until every key is complete, so the result
    is exactly the ``m`` lowest priorities of every key.  Priorities are a
    function of the data, so a recomputed task draws the same rows.
    """
    u = F.pmod(F.xxhash64(F.col(row_id), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    rows = df.select(key, row_id, u.alias("_u"))
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    pending = sizes
    factor = oversample
    done = None
    while True:
        cut = F.least(F.lit(1.0), (F.lit(factor * m) + F.lit(16)) / F.col("_n"))
        cand = rows.join(pending, key).where(F.col("_u") < cut)
        ranked = cand.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy("_u", row_id)))
        picked = ranked.where(F.col("_r") <= m).select(row_id, key, "_n").checkpoint(eager=True)
        got = picked.groupBy(key).agg(F.count(F.lit(1)).alias("_k"), F.first("_n").alias("_n"))
        short = got.where(F.col("_k") < F.least(F.col("_n"), F.lit(m))).select(key)
        missing = pending.select(key).join(got.select(key), key, "left_anti")
        redo = short.unionByName(missing)
        complete = picked.join(redo, key, "left_anti").select(row_id, key)
        done = complete if done is None else done.unionByName(complete)
        if redo.limit(1).count() == 0:
            return done
        pending = sizes.join(redo, key, "left_semi")
        factor = max(factor, 1.0) * 4


def span_sample_by_endpoint(spark: SparkSession, tables_dir: str, m: int = 100, seed: int | None = None) -> DataFrame:
    """A uniform random sample of up to ``m`` spans per endpoint, for inspection."""
    seed = random.randrange(1 << 30) if seed is None else seed
    ensure_checkpoint_dir(spark)
    return sample_per_key(spans(spark, tables_dir), "endpoint_id", "span_id", m, seed)


def host_endpoint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of endpoints sharing hosts: component id and its distinct hosts.

    Endpoints and hosts become nodes of one graph (endpoint e as 2e, host h
    as 2h + 1, so both keep their order), with one edge per distinct
    (endpoint, host) pair; ``operators.graph.components`` finds each node's
    root.  The component id is the smallest endpoint among the root's
    members; endpoints seen only without a host are components of their own.
    """
    df = spans(spark, tables_dir)
    pairs = df.where(F.col("host_id").isNotNull()).select("endpoint_id", "host_id").distinct()
    edges = pairs.select(
        (F.col("endpoint_id").cast("bigint") * 2).alias("a"), (F.col("host_id").cast("bigint") * 2 + 1).alias("b")
    )
    roots = components(edges)
    members = roots.where(F.pmod(F.col("node"), F.lit(2)) == 0).select(
        (F.col("node") / 2).cast("int").alias("endpoint_id"), "root"
    )
    comp = members.groupBy("root").agg(F.min("endpoint_id").alias("component"))
    hosts = roots.where(F.pmod(F.col("node"), F.lit(2)) == 1).groupBy("root").agg(F.count(F.lit(1)).alias("hosts"))
    linked = members.join(comp, "root").join(hosts, "root", "left").select("endpoint_id", "component", "hosts")
    alone = df.select("endpoint_id").distinct().join(linked, "endpoint_id", "left_anti").select(
        "endpoint_id", F.col("endpoint_id").alias("component"), F.lit(0).cast("bigint").alias("hosts")
    )
    return linked.unionByName(alone).select(
        "endpoint_id", F.col("component").cast("int").alias("component"), F.coalesce("hosts", F.lit(0)).alias("hosts")
    )


def endpoint_features(df: DataFrame) -> DataFrame:
    """Per endpoint: span count, error rate, and log mean and deviation of duration."""
    base = baselines(df)
    err = df.groupBy("endpoint_id").agg(
        (F.count_if(is_error()) / F.greatest(F.count("error_occurred"), F.lit(1))).alias("error_rate")
    )
    return base.join(err, "endpoint_id").select(
        "endpoint_id",
        "spans",
        F.log1p(F.coalesce("mean_duration", F.lit(0.0))).alias("log_mean"),
        F.log1p(F.coalesce("stddev_duration", F.lit(0.0))).alias("log_stddev"),
        "error_rate",
    )


def endpoint_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group endpoints by latency and error behaviour with k-means on their baselines.

    Features: log mean and log deviation of duration, error rate and log
    span count, standardised.  Spark ML's k-means runs distributed over the
    endpoint table.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = endpoint_features(spans(spark, tables_dir)).withColumn("log_spans", F.log1p("spans"))
    cols = ["log_mean", "log_stddev", "error_rate", "log_spans"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipe.fit(feats)
    out = model.transform(feats)
    return out.select(
        "endpoint_id", F.col("cluster").cast("int").alias("cluster"), "spans",
        F.expm1("log_mean").alias("mean_duration"), F.expm1("log_stddev").alias("stddev_duration"), "error_rate",
    )


def train_error_model(spans_df: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Learn to predict whether a span is an error; report held-out quality.

    Spans with a known flag (0 or 1) are split by a hash of span_id into
    training and held-out rows.  Features: method (normalised case and
    spaces), log duration with a missing-value flag, and the training error
    rates of the span's endpoint and host.  A training row's rates leave out
    the fifth of the training rows that it belongs to, so its own label is
    never among its features.  A logistic regression is fit on the training
    rows and stored under ``spark.checkpoint.dir``; the stored model scores the
    held-out rows.  Returns one row: rows in each part, held-out AUC and
    accuracy, and the accuracy of always answering the majority class.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    spark = spans_df.sparkSession
    df = spans_df.where(F.col("error_occurred").isin(0, 1)).select(
        "span_id", "endpoint_id", "host_id", "duration",
        F.coalesce(F.nullif(F.upper(F.trim("method")), F.lit("")), F.lit("(none)")).alias("method"),
        F.col("error_occurred").cast("double").alias("label"),
    )
    held = F.pmod(F.xxhash64("span_id", F.lit(seed)), F.lit(1000)) < int(test_share * 1000)
    fold = F.when(~held, F.pmod(F.xxhash64("span_id", F.lit(seed + 1)), F.lit(5)))
    df = df.withColumns({"held_out": held, "fold": fold})
    train = df.where(~F.col("held_out"))
    prior = train.agg(F.avg("label")).first()[0] or 0.0

    def with_rate(rows, key):
        by_fold = train.groupBy(key, "fold").agg(F.sum("label").alias("_e"), F.count(F.lit(1)).alias("_n"))
        whole = by_fold.groupBy(key).agg(F.sum("_e").alias("_all_e"), F.sum("_n").alias("_all_n"))
        left = [F.coalesce(all_, F.lit(0)) - F.coalesce(own, F.lit(0)) for all_, own in (("_all_e", "_e"), ("_all_n", "_n"))]
        # smoothed toward the overall rate, so rare keys do not look certain
        rate = (left[0] + 10 * prior) / (left[1] + 10)
        joined = rows.join(whole, key, "left").join(by_fold, [key, "fold"], "left")
        return joined.withColumn(f"{key}_rate", rate).drop("_e", "_n", "_all_e", "_all_n")

    feats = (
        with_rate(with_rate(df, "endpoint_id"), "host_id")
        .select(
            "label", "held_out", "method",
            F.col("endpoint_id_rate").alias("endpoint_rate"),
            F.col("host_id_rate").alias("host_rate"),
            F.when(usable(), F.log1p("duration")).otherwise(0.0).alias("log_duration"),
            F.when(usable(), 0.0).otherwise(1.0).alias("duration_missing"),
        )
    )
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="method", outputCol="method_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["method_ix"], outputCols=["method_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["method_vec", "endpoint_rate", "host_rate", "log_duration", "duration_missing"],
                outputCol="features",
            ),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]
    )
    # A fitted model holds its training summary, and with it the session, which
    # cannot be sent to tasks once it has observed a metric.  The stored one does not.
    path = f"{run_folder(spark, 'error_model')}/model"
    pipe.fit(feats.where(~F.col("held_out"))).write().save(path)
    scored = PipelineModel.load(path).transform(feats.where(F.col("held_out")))
    auc = binned_auc(scored.select("label", vector_to_array("probability")[1].alias("p")))
    stats = feats.agg(
        F.count_if(~F.col("held_out")).alias("train_rows"),
        F.count_if(F.col("held_out")).alias("test_rows"),
    ).first()
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    test_prior = scored.agg(F.avg("label")).first()[0] or 0.0
    return spark.createDataFrame(
        [(stats.train_rows, stats.test_rows, float(auc), float(acc or 0.0), float(max(test_prior, 1 - test_prior)))],
        "train_rows bigint, test_rows bigint, test_auc double, test_accuracy double, majority_accuracy double",
    )


def binned_auc(scored: DataFrame, bins: int = 1000) -> float:
    """Area under the ROC curve of scores ``p`` in [0, 1] against 0/1 ``label``.

    Scores are counted per bin with a grouped aggregate (at most ``bins + 1``
    rows reach the Spark driver); the area is summed over the bins, a pair
    in the same bin counting one half.  The error is below one bin's width.
    """
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins)).cast("int")
    rows = scored.groupBy(b.alias("bin")).agg(
        F.sum(F.col("label")).alias("pos"), F.sum(1 - F.col("label")).alias("neg")
    ).collect()
    total_pos = sum(r.pos for r in rows)
    total_neg = sum(r.neg for r in rows)
    if not total_pos or not total_neg:
        return float("nan")
    area, neg_below = 0.0, 0.0
    for r in sorted(rows, key=lambda r: r.bin):
        area += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    return area / (total_pos * total_neg)


def error_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error model over the span table, with its held-out quality."""
    return train_error_model(spans(spark, tables_dir))


def stats_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published current stats per endpoint beside baselines recomputed from spans."""
    pub = stats_latest(spark, tables_dir).groupBy("endpoint_id").agg(
        F.max_by(F.struct("mean", "stddev"), F.struct("offset", "partition")).alias("p")
    ).select("endpoint_id", F.col("p.mean").alias("published_mean"), F.col("p.stddev").alias("published_stddev"),
             F.lit(True).alias("_pub"))
    comp = baselines(spans(spark, tables_dir)).select(
        "endpoint_id", F.col("mean_duration").alias("computed_mean"), F.col("stddev_duration").alias("computed_stddev"),
        F.lit(True).alias("_comp"),
    )
    j = pub.join(comp, "endpoint_id", "full")
    status = F.when(F.col("_pub") & F.col("_comp"), "both").when(F.col("_pub"), "published_only").otherwise("computed_only")
    return j.select(
        "endpoint_id", "published_mean", "published_stddev", "computed_mean", "computed_stddev",
        F.coalesce(status, F.lit("computed_only")).alias("status"),
    )


def reconcile_alerts(published: DataFrame, built: DataFrame) -> DataFrame:
    """Published alert records beside alerts rebuilt from spans, per endpoint and window.

    ``published`` holds decoded alert fields (endpoint_id, band counts,
    errors, timestamp, partition, offset); when one window was published
    more than once, the record latest in the log counts.  ``built`` holds
    ``hourly_alerts`` rows.  Windows match on (endpoint_id, timestamp = end
    of the hour in epoch ms).  ``matches`` is true when the four band counts
    agree and so do the errors (when the published record carries them).
    """
    cols = list(BANDS) + ["errors"]
    pub = published.groupBy("endpoint_id", "timestamp").agg(
        F.max_by(F.struct(*cols), F.struct("offset", "partition")).alias("p")
    )
    blt = built.select("endpoint_id", "timestamp", F.struct(*cols).alias("b"))
    j = pub.join(blt, ["endpoint_id", "timestamp"], "full")
    same = F.lit(True)
    for c in BANDS:
        same = same & (F.col(f"p.{c}") == F.col(f"b.{c}"))
    same = same & (F.col("p.errors").isNull() | (F.col("p.errors") == F.col("b.errors")))
    status = (
        F.when(F.col("p").isNotNull() & F.col("b").isNotNull(), "both")
        .when(F.col("p").isNotNull(), "published_only")
        .otherwise("built_only")
    )
    return j.select(
        "endpoint_id",
        F.timestamp_millis(F.col("timestamp") - 3_600_000).alias("window_start"),
        F.col("p.zscoreAbove3").alias("published_above3"),
        F.col("b.zscoreAbove3").alias("built_above3"),
        F.col("p.errors").alias("published_errors"),
        F.col("b.errors").alias("built_errors"),
        F.coalesce(same, F.lit(False)).alias("matches"),
        status.alias("status"),
    )


def alert_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts received on the alert topic beside hourly alerts rebuilt from the span table."""
    dec = feeds.decoded_alerts(spark, tables_dir).where(F.col("d.reason").isNull())
    published = dec.select(
        "partition", "offset", *[F.col(f"d.{f.name}").alias(f.name) for f in feeds.ALERT_FIELDS]
    )
    return reconcile_alerts(published, hourly_alerts(spans(spark, tables_dir)))
