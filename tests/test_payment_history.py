"""Card histories against SQL that joins every payment with all earlier ones of its card."""

import pytest
from pyspark.sql import functions as F

from ridelake.plans.payment_history import PAYMENT_FEATURES_SQL, card_history, payment_features_asof
from ridelake.sources.tables import Tables
from tests.conftest import assert_matches_sql, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    assert_matches_sql(payment_features_asof(spark, f"{data_root}/{folder}"), PAYMENT_FEATURES_SQL,
                       f"{data_root}/{folder}")


def test_one_card_with_ties_and_day_bounds(spark):
    """Made-up payments of one card: two at one instant, one exactly 24 hours after a failure."""
    rows = [(1, 10, "2026-01-01 23:00:00", 4.0, "failed"), (2, 11, "2026-01-02 23:00:00", 6.0, "captured"),
            (3, 12, "2026-01-02 23:00:00", 8.0, "failed"), (4, 10, "2026-01-02 23:00:00.000001", 1.0, "captured"),
            (5, 99, "2026-01-09 00:00:00", 1.0, "captured")]
    payments = spark.createDataFrame([(*r, "c") for r in rows], "payment_id long, trip_id long, paid_at string, "
                                     "amount double, pay_status string, card_hash string").withColumns(
        {"paid_at": F.to_timestamp("paid_at"), "amount": F.col("amount").cast("decimal(12,2)")})
    trips = spark.createDataFrame([(10, 1, 7), (10, 2, 8), (11, 1, 8), (12, 1, None)],
                                  "trip_id long, updated_at long, rider_id long")
    got = {r.payment_id: tuple(r)[2:] for r in card_history(payments, trips).collect()}
    assert got == {1: (0, 0, None, None, 0), 2: (1, 1, 4.0, 86400.0, 1), 3: (1, 1, 4.0, 86400.0, 1),
                   4: (3, 1, 6.0, 1e-6, 1), 5: (4, 0, 4.75, 522000.0 - 1e-6, 1)}


def test_later_payments_change_nothing(spark, sf001):
    t = Tables(spark, sf001)
    cut = F.col("paid_at") < "2026-02-10"
    before = card_history(t.payments.filter(cut), t.trips)
    assert spark_rows(before) == spark_rows(card_history(t.payments, t.trips).filter(cut))
