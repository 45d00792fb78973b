import pytest

from ridelake.plans import trip_reports as tr
from tests.conftest import assert_matches_sql

CASES = [
    (tr.trips_with_zones, tr.TRIPS_WITH_ZONES_SQL),
    (tr.zone_daily_gold, tr.ZONE_DAILY_GOLD_SQL),
    (tr.driver_daily_earnings, tr.DRIVER_DAILY_EARNINGS_SQL),
    (tr.revenue_subtotals, tr.REVENUE_SUBTOTALS_SQL),
    (tr.payment_type_pivot, tr.PAYMENT_TYPE_PIVOT_SQL),
    (tr.zone_hour_stats, tr.ZONE_HOUR_STATS_SQL),
    (tr.top_routes, tr.TOP_ROUTES_SQL),
    (tr.tip_rate_stats, tr.TIP_RATE_STATS_SQL),
    (tr.trip_derived_measures, tr.TRIP_DERIVED_MEASURES_SQL),
    (tr.trips_scan_window, tr.TRIPS_SCAN_WINDOW_SQL),
    (tr.zone_median_fare, tr.ZONE_MEDIAN_FARE_SQL),
    (tr.trip_calendar_parts, tr.TRIP_CALENDAR_PARTS_SQL),
    (tr.trip_hour_split, tr.TRIP_HOUR_SPLIT_SQL),
    (tr.zone_hourly_series, tr.ZONE_HOURLY_SERIES_SQL),
    (tr.late_arrival_profile, tr.LATE_ARRIVAL_PROFILE_SQL),
    (tr.trip_fare_audit, tr.TRIP_FARE_AUDIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf01, fn, sql):
    assert_matches_sql(fn(spark, sf01), sql, sf01)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)


def test_scan_window_pushes_filters(spark, sf01):
    plan = tr.trips_scan_window(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "pickup_zone" in plan
    assert "ReadSchema: struct<trip_id:bigint,updated_at:timestamp,pickup_ts:timestamp," \
           "pickup_zone:int,fare_amount:double>" in plan


def test_hour_split_sums_back(spark, sf01):
    from pyspark.sql import functions as F
    parts = tr.trip_hour_split(spark, sf01).groupBy("trip_id").agg(
        F.sum("minutes").alias("m"), F.sum("fare_share").alias("f"))
    silver = tr.silver_trips(tr.Tables(spark, sf01).trips, tr.Tables(spark, sf01).zones)
    joined = parts.join(silver, "trip_id").select(
        F.abs(F.col("m") - tr.minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))).alias("dm"),
        F.abs(F.col("f") - F.col("fare_amount")).alias("df"))
    worst = joined.agg(F.max("dm"), F.max("df")).first()
    assert worst[0] < 1e-6 and worst[1] < 1e-6
