from pyspark.sql import functions as F

from ridelake.plans import orders, silver
from tests.conftest import assert_matches_sql


def test_revenue_by_region_year(spark, sf01):
    df = orders.revenue_by_region_year(spark, sf01)
    rows = assert_matches_sql(df, orders.REVENUE_BY_REGION_YEAR_SQL, sf01)
    assert len(rows) == 35
    africa = [r for r in rows if r[0] == "AFRICA" and r[1] == 1995][0]
    assert africa[2] == 1775 and abs(africa[3] - 90245938.6647) < 1e-3


def test_silver_build_matches_sql(spark, sf01):
    df = silver.trips_silver_build(spark, sf01)
    assert_matches_sql(df, silver.SILVER_TRIPS_SQL, sf01)


def test_quarantine_matches_sql(spark, sf01):
    df = silver.trips_quarantine(spark, sf01)
    assert_matches_sql(df, silver.QUARANTINED_TRIPS_SQL, sf01)


def test_silver_and_quarantine_partition_current(spark, odd):
    cur = silver.current(spark, odd).select("trip_id")
    s = silver.silver(spark, odd).select("trip_id")
    q = silver.quarantined_trips(silver.Tables(spark, odd).trips,
                                 silver.Tables(spark, odd).zones).select("trip_id")
    assert s.count() + q.count() == cur.count() == cur.distinct().count()
    assert s.join(q, "trip_id").count() == 0


def test_odd_silver_matches_sql(spark, odd):
    assert_matches_sql(silver.silver(spark, odd), silver.SILVER_TRIPS_SQL, odd)
