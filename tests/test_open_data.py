import pytest

from ridelake.plans.open_data import TRIPS_OPEN_DATA_SQL, publish_trips, trips_open_data
from ridelake.plans.silver import silver
from ridelake.session import run_dir
from ridelake.sources.tables import Tables
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(trips_open_data(spark, base), TRIPS_OPEN_DATA_SQL, base)


def test_report_counts_published_and_withheld_trips(spark, sf001):
    trips, folder = silver(spark, sf001).filter("trip_status = 'completed'"), run_dir(spark, "open_data")
    published = publish_trips(trips, Tables(spark, sf001).zones, folder, min_riders=9)
    report = {r.level: r.trips for r in spark.read.parquet(f"{folder}/report").collect()}
    assert sum(report.values()) == trips.count() and report[None] > 0
    assert published.count() == trips.count() - report[None]
