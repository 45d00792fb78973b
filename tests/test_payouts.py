"""Payouts against SQL that works out every payout date anew, and in several runs."""

import pytest
from pyspark.sql import functions as F

from ridelake.plans.payouts import WEEKLY_DRIVER_PAYOUTS_SQL, pay_drivers, payout_table, weekly_driver_payouts
from ridelake.session import run_dir
from ridelake.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_matches_sql, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_matches_sql(weekly_driver_payouts(spark, base), WEEKLY_DRIVER_PAYOUTS_SQL, base)


def test_weekly_runs_pay_the_same_and_never_twice(spark, sf001):
    t = Tables(spark, sf001)
    payouts = payout_table(spark, run_dir(spark, "payouts"))
    for monday in ["2026-01-19", "2026-02-09", "2026-02-16"]:
        known = t.trips.filter(F.col("published_at") < monday)
        assert pay_drivers(payouts, known, t.zones) is not None
        written = spark_rows(payouts.read())
        assert pay_drivers(payouts, known, t.zones) is None
    pay_drivers(payouts, t.trips, t.zones)
    assert spark_rows(payouts.read().filter("payout_date <= '2026-02-16'")) == written
    assert spark_rows(payouts.read()) == spark_rows(weekly_driver_payouts(spark, sf001))


def test_record_that_came_too_late_is_settled_next(spark, sf001):
    t = Tables(spark, sf001)
    late = t.trips.filter("driver_id IS NOT NULL AND trip_status = 'completed'").orderBy("published_at").first()
    payouts = payout_table(spark, run_dir(spark, "payouts"))
    pay_drivers(payouts, t.trips.filter((F.col("trip_id") != late.trip_id) & (F.col("published_at") < "2026-02-16")),
                t.zones)
    pay_drivers(payouts, t.trips, t.zones)
    total = lambda df: {r.driver_id: r.paid for r in df.groupBy("driver_id").agg(F.sum("payout").alias("paid"))
                        .filter("paid <> 0").collect()}
    assert total(payouts.read()) == total(weekly_driver_payouts(spark, sf001))


def test_no_trips_pay_nothing(spark, tmp_path):
    for name in ("trips", "zones"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert weekly_driver_payouts(spark, str(tmp_path)).collect() == []
