import duckdb
import pytest

from ledgerline.sources.jdbc import key_ranges


@pytest.mark.parametrize("lo,hi,n", [(1, 100, 8), (5, 5, 4), (-50, 50, 3), (0, 7, 20)])
def test_ranges_cover_every_key_once(lo, hi, n):
    preds = key_ranges("span_id", lo, hi, n)
    assert 1 <= len(preds) <= n
    con = duckdb.connect()
    keys = ["NULL", lo - 1000, lo, (lo + hi) // 2, hi, hi + 1000]
    for key in keys:
        hits = sum(
            con.execute(f"SELECT count(*) FROM (SELECT {key}::BIGINT AS span_id) WHERE {p}").fetchone()[0] for p in preds
        )
        assert hits == 1, (key, preds)
