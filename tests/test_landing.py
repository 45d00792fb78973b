import datetime as dt

from pyspark.sql import functions as F

from ridelake.session import run_dir
from ridelake.sources import landing
from ridelake.sources.tables import SCHEMAS, TRIP_COLUMNS, read_table
from tests.conftest import assert_matches_sql


def test_bronze_keeps_every_row_and_skips_loaded_files(spark, odd):
    bronze = run_dir(spark, "bronze_test")
    src = f"{odd}/trips.parquet"
    first = landing.ingest_trip_files(spark, [src], bronze)
    trips = read_table(spark, odd, "trips")
    assert first.count() == trips.count()
    assert first.select(*TRIP_COLUMNS).exceptAll(trips).count() == 0
    again = landing.ingest_trip_files(spark, [src], bronze)
    assert again.count() == trips.count()
    per_hash = first.groupBy("bronze_row_hash").agg(
        F.count_distinct(F.struct(*TRIP_COLUMNS)).alias("k"))
    assert per_hash.filter("k > 1").count() == 0
    assert first.select("bronze_row_hash").distinct().count() == trips.distinct().count()


def test_bronze_leaves_out_a_load_that_was_never_recorded(spark, odd, sf001):
    bronze = run_dir(spark, "bronze_retry_test")
    one, two = f"{odd}/trips.parquet", f"{sf001}/trips.parquet"
    (spark.read.schema(SCHEMAS["trips"]).parquet(one).withColumn("bronze_row_hash", F.lit("x"))
     .write.parquet(f"{bronze}/data/load=00e1"))
    loaded = landing.ingest_trip_files(spark, [one, two], bronze)
    assert loaded.count() == spark.read.parquet(one).count() + spark.read.parquet(two).count()
    assert loaded.filter("bronze_row_hash = 'x'").isEmpty()


def test_bronze_merges_late_added_column(spark, tmp_path):
    # Made-up landing files: an older file without congestion_fee, a newer one with it.
    cols = [c for c in TRIP_COLUMNS if c != "congestion_fee"]
    ts = dt.datetime(2026, 1, 1, 8, 0, 0)
    base = {c: None for c in TRIP_COLUMNS}
    base.update(trip_id=1, updated_at=ts, pickup_zone=1, distance_km=1.0, fare_amount=5.0,
                tolls_amount=0.0, trip_status="completed", published_at=ts, source_file="f1")
    old = spark.createDataFrame([tuple(base[c] for c in cols)],
                                ", ".join(f for f in SCHEMAS["trips"].split(", ")
                                          if not f.startswith("congestion_fee")))
    new_row = dict(base, trip_id=2, congestion_fee=2.5, source_file="f2")
    new = spark.createDataFrame([tuple(new_row[c] for c in TRIP_COLUMNS)], SCHEMAS["trips"])
    old.write.parquet(str(tmp_path / "old"))
    new.write.parquet(str(tmp_path / "new"))
    bronze = run_dir(spark, "bronze_merge_test")
    landing.ingest_trip_files(spark, [str(tmp_path / "old")], bronze)
    out = landing.ingest_trip_files(spark, [str(tmp_path / "old"), str(tmp_path / "new")], bronze)
    got = {r.trip_id: r.congestion_fee for r in out.collect()}
    assert got == {1: None, 2: 2.5}


def test_format_roundtrip_matches_sql(spark, sf01):
    assert_matches_sql(landing.trips_format_roundtrip(spark, sf01),
                       landing.TRIPS_FORMAT_ROUNDTRIP_SQL, sf01)


def test_format_roundtrip_is_exact(spark, odd, tmp_path):
    trips = read_table(spark, odd, "trips")
    # Made-up tricky text values: empty string, commas, quotes, newline, non-ASCII.
    ts = dt.datetime(2026, 2, 1, 10, 0, 0, 123456)
    tricky = spark.createDataFrame(
        [(99, ts, None, None, ts, None, 1, None, None, 1.0, 2.0, None, 0.0, None, "",
          'a "quoted", value\nnext', ts, "ü,é\"x")], SCHEMAS["trips"])
    src = trips.unionByName(tricky)
    frames = landing.roundtrip_frames(spark, src, str(tmp_path / "rt"))
    for fmt, df in frames.items():
        assert df.exceptAll(src).count() == 0, fmt
        assert src.exceptAll(df).count() == 0, fmt
