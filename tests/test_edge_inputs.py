"""Inputs at the edge of what the jobs accept: one-sided tables and very long runs."""

import shutil

import pytest
from pyspark.sql import functions as F

from ridelake.plans import silver
from ridelake.plans.feedback import clean_comment


@pytest.mark.parametrize("keep_valid", [True, False])
def test_quarantine_and_silver_with_one_side_empty(spark, sf001, tmp_path, keep_valid):
    shutil.copy(f"{sf001}/zones.parquet", tmp_path / "zones.parquet")
    bad = silver.trips_quarantine(spark, sf001).select("trip_id").distinct()
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    trips.join(bad, "trip_id", "left_anti" if keep_valid else "left_semi").write.parquet(
        f"{tmp_path}/trips.parquet")
    assert silver.trips_quarantine(spark, str(tmp_path)).isEmpty() == keep_valid
    assert silver.trips_silver_build(spark, str(tmp_path)).isEmpty() != keep_valid


def test_phone_masks_survive_long_digit_runs(spark):
    rows = [("call " + "7" * 200_000 + " now",), ("(555) 123-4567 x",), ("12 34 5",)]
    got = spark.createDataFrame(rows, "c string").select(clean_comment(F.col("c"))).collect()
    assert [r[0] for r in got] == ["call [phone] now", "([phone] x", "12 34 5"]
