import pytest

from ledgerline.plans import feeds as FD
from tests.oracle import assert_same

CASES = [
    ("primitive_payloads", FD.primitive_payloads, FD.PRIMITIVE_PAYLOADS_SQL),
    ("schema_usage", FD.schema_usage, FD.SCHEMA_USAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_jobs_match_sql(spark, sf001, name, job, sql):
    assert assert_same(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_jobs_on_odd_rows(spark, odd, name, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0
