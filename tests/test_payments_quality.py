import pytest

from ridelake.plans import payments as pm
from ridelake.plans import quality as qa
from tests.conftest import assert_matches_sql

CASES = [
    (pm.payments_silver_validate, pm.PAYMENTS_SILVER_VALIDATE_SQL),
    (pm.payment_reconciliation, pm.PAYMENT_RECONCILIATION_SQL),
    (qa.orphan_reference_report, qa.ORPHAN_REFERENCE_REPORT_SQL),
    (qa.data_quality_report, qa.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, fn, sql):
    assert_matches_sql(fn(spark, sf01), sql, sf01)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)


def test_quality_report_has_every_metric(spark, sf001):
    names = {r.metric for r in qa.data_quality_report(spark, sf001).collect()}
    assert len(names) == 4 + 18 + 9
    assert {"null_congestion_fee", "exact_duplicates", "superseded_versions"} <= names
