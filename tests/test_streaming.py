import datetime as dt
import os
import random

import duckdb

from ledgerline.plans import votes
from ledgerline.sinks.batch_log import BatchLog


def _split(src, dst, parts, order, first, last, repeat_tail=0):
    """Write files ``first``..``last - 1`` of ``parts`` slices of a table, in ``order``."""
    os.makedirs(dst, exist_ok=True)
    con = duckdb.connect()
    con.execute(
        f"CREATE TABLE t AS SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS _slice FROM read_parquet('{src}')"
    )
    for i in range(first, last):
        con.execute(
            f"COPY (SELECT * EXCLUDE (_slice) FROM t WHERE _slice = {i + 1}) TO '{dst}/part-{i:03d}.parquet' (FORMAT parquet)"
        )
    if repeat_tail:
        # records delivered again in a later file
        con.execute(
            f"COPY (SELECT * EXCLUDE (_slice) FROM t WHERE _slice = 1 LIMIT {repeat_tail}) TO '{dst}/part-again.parquet' (FORMAT parquet)"
        )


def _split_by_time(sources, parts, first, last):
    """Write time slices ``first``..``last - 1`` of several tables, cut at the same instants."""
    con = duckdb.connect()
    union = " UNION ALL ".join(f"SELECT \"timestamp\" FROM read_parquet('{src}')" for src, _ in sources)
    cuts = con.execute(
        f"SELECT quantile_disc(\"timestamp\", [{', '.join(str(i / parts) for i in range(1, parts))}]) FROM ({union})"
    ).fetchone()[0]
    bounds = [None] + list(cuts) + [None]
    for src, dst in sources:
        os.makedirs(dst, exist_ok=True)
        for i in range(first, last):
            lo, hi = bounds[i], bounds[i + 1]
            cond = " AND ".join(
                c for c in (
                    f"\"timestamp\" >= '{lo}'::TIMESTAMPTZ" if lo is not None else "",
                    f"\"timestamp\" < '{hi}'::TIMESTAMPTZ" if hi is not None else "",
                ) if c
            ) or "TRUE"
            con.execute(
                f"COPY (SELECT * FROM read_parquet('{src}') WHERE {cond}) TO '{dst}/part-{i:03d}.parquet' (FORMAT parquet)"
            )


def _wait(q):
    q.awaitTermination()
    assert q.exception() is None


def test_replayed_batch_is_not_written_twice(spark, scratch):
    sink = BatchLog(f"{scratch}/log", "k string, n bigint")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    sink.write(df, 0)
    sink.write(df, 0)
    # an attempt that crashed before committing is never read
    df.write.parquet(f"{scratch}/log/data/batch=1/attempt=crashed")
    assert sorted(map(tuple, sink.rows(spark).drop("batch").collect())) == [("a", 1), ("b", 2)]


def test_interrupted_commits_and_snapshots_are_repeated(spark, scratch):
    sink = BatchLog(f"{scratch}/log", "k string, n bigint")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    sink.write(rows, 0)
    # what a crash leaves behind: data without a commit, and a commit or snapshot that was being written
    rows.write.parquet(f"{scratch}/log/data/batch=1/attempt=crashed")
    for unfinished in ("data_commits/batch=1/attempt=crashed", "snapshots_commits/upto=0/attempt=crashed"):
        os.makedirs(f"{scratch}/log/{unfinished}/_temporary/0")
    rows.limit(1).write.parquet(f"{scratch}/log/snapshots/upto=0/attempt=crashed")
    assert not sink.committed(spark, 1)
    assert sorted(map(tuple, sink.latest(spark, ["k"]).collect())) == [("a", 1), ("b", 2)]
    sink.write(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    want = [("a", 5), ("b", 2)]
    assert sorted(map(tuple, sink.latest(spark, ["k"]).collect())) == want
    assert sink.compact(spark, ["k"]) == 1 == sink.compact(spark, ["k"])
    assert sorted(map(tuple, sink.latest(spark, ["k"]).collect())) == want


def test_stream_from_latest_sees_only_new_records(spark, sf001, scratch):
    from ledgerline.sources.topics import stream_from

    folder = f"{scratch}/lines"
    _split(f"{sf001}/line_records.parquet", folder, 3, '"offset"', 0, 2)
    stream = stream_from(spark, folder, "latest")
    out = f"{scratch}/out"
    _split(f"{sf001}/line_records.parquet", folder, 3, '"offset"', 2, 3)
    q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/ck") \
        .trigger(availableNow=True).start()
    _wait(q)
    got = spark.read.parquet(out)
    con = duckdb.connect()
    first = con.execute(
        f"SELECT \"partition\", max(\"offset\") FROM read_parquet(['{folder}/part-000.parquet', '{folder}/part-001.parquet']) GROUP BY 1"
    ).fetchall()
    ends = dict(first)
    rows = got.select("partition", "offset").collect()
    assert rows and all(r.offset > ends.get(r.partition, -1) for r in rows)
    want = con.execute(
        f"SELECT count(*) FROM read_parquet('{folder}/part-002.parquet') t WHERE \"offset\" > coalesce("
        + "CASE \"partition\" " + " ".join(f"WHEN {p} THEN {o}" for p, o in ends.items()) + " END, -1)"
    ).fetchone()[0]
    assert len(rows) == want
