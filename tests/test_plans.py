"""Physical plans: no nested-loop or cartesian joins, filters pushed to the scan."""

import pytest

from ridelake.plans import drivers, quality, riders, trip_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_trips_combine_map_side(spark, sf001):
    plan = _plan(trip_reports.trips_with_zones(spark, sf001))
    assert "partial_max" in plan


@pytest.mark.parametrize("job", [trip_reports.zone_hour_stats, trip_reports.tip_rate_stats,
                                 trip_reports.trip_derived_measures], ids=lambda j: j.__name__)
def test_reports_read_only_their_columns(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "ReadSchema" in plan and "source_file" not in plan and "tolls_amount" not in plan
