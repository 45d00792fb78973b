"""The star schema against SQL that compares every trip with all versions of its driver."""

import pytest
from pyspark.sql import functions as F

from ridelake.plans.star_schema import TRIP_STAR_SCHEMA_SQL, check_keys, trip_star_schema
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    facts = trip_star_schema(spark, base)
    assert_matches_sql(facts.drop("driver_key"), TRIP_STAR_SCHEMA_SQL, base)
    known = facts.filter("version_from IS NOT NULL")
    versions = known.select("driver_id", "version_from", "driver_key").distinct()
    assert versions.count() == known.select("driver_key").distinct().count() == known.select(
        "driver_id", "version_from").distinct().count() > 10
    assert [r[0] for r in facts.filter("version_from IS NULL").select("driver_key").distinct().collect()] == [-1]


def test_missing_and_repeated_keys_are_errors(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    check_keys(facts, {"k": spark.range(3)})
    for dimension in (spark.range(2), spark.range(3).union(spark.range(3))):
        with pytest.raises(ValueError):
            check_keys(facts, {"k": dimension})
