import pytest

from ridelake.plans import drivers as dr
from tests.conftest import assert_matches_sql

CASES = [
    (dr.drivers_cdc_merge, dr.DRIVERS_CDC_MERGE_SQL),
    (dr.drivers_scd2_history, dr.DRIVERS_SCD2_HISTORY_SQL),
    (dr.driver_rating_changes, dr.DRIVER_RATING_CHANGES_SQL),
    (dr.drivers_without_trips, dr.DRIVERS_WITHOUT_TRIPS_SQL),
    (dr.inactive_driver_alerts, dr.INACTIVE_DRIVER_ALERTS_SQL),
    (dr.driver_running_earnings, dr.DRIVER_RUNNING_EARNINGS_SQL),
    (dr.driver_monthly_rank, dr.DRIVER_MONTHLY_RANK_SQL),
    (dr.driver_trip_overlaps, dr.DRIVER_TRIP_OVERLAPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_driver_job_matches_sql(spark, sf01, fn, sql):
    assert_matches_sql(fn(spark, sf01), sql, sf01)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_driver_job_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)


def test_scd2_late_change_splits_interval(spark):
    from pyspark.sql import functions as F
    snap = spark.createDataFrame(
        [(1, "sedan", 5, 4.5, "active")],
        "driver_id long, vehicle_type string, home_zone int, rating double, status string")
    # Made-up change rows: they arrive out of order and change 12 happened
    # between the other two.
    ch = spark.createDataFrame(
        [(11, 1, "U", "2026-01-05 00:00:00", "suv", 5, 4.5, "active"),
         (13, 1, "U", "2026-01-09 00:00:00", "van", 5, 4.5, "active"),
         (12, 1, "U", "2026-01-07 00:00:00", "ev", 5, 4.5, "active"),
         (12, 1, "U", "2026-01-07 00:00:00", "ev", 5, 4.5, "active"),
         (14, 1, "U", "2026-01-10 00:00:00", "van", 5, 4.5, "active"),
         (15, 1, "D", "2026-01-12 00:00:00", None, None, None, None)],
        "change_id long, driver_id long, op string, changed_at string, vehicle_type string, "
        "home_zone int, rating double, status string"
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    rows = dr.driver_history_frame(snap, ch).orderBy("valid_from").collect()
    assert [r.vehicle_type for r in rows] == ["sedan", "suv", "ev", "van"]
    assert str(rows[2].valid_to) == "2026-01-09 00:00:00"
    assert str(rows[3].valid_to) == "2026-01-12 00:00:00" and not rows[3].is_current
