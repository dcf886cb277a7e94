"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "span_facts",
    "schema_registry",
    "feed_records",
    "line_records",
    "keyword_records",
    "vote_records",
    "documents",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(values, places=6):
    return Counter(tuple(norm(x, places) for x in r) for r in values)


def assert_same(df, tables_dir: str, sql: str, places: int = 6) -> int:
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    con = duck(tables_dir)
    expected_rel = con.execute(sql)
    cols = [d[0] for d in expected_rel.description]
    expected = rows_of(expected_rel.fetchall(), places)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of([tuple(r) for r in df.collect()], places)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:5]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:5]}"
    )
    return sum(got.values())
