"""Streams are fed over several landed files and restarted from checkpoints."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.plans import silver
from ridelake.session import run_dir
from ridelake.sources.tables import PING_COLUMNS, TRIP_COLUMNS, Tables, read_table, table_path
from ridelake.streaming import pings as sp
from ridelake.streaming import trips as st
from tests.conftest import assert_matches_sql, spark_rows


def _land(spark, df, order_col, n_files, path, flat_dir=None):
    """Split a table into ``n_files`` landed files in arrival order."""
    ranked = df.withColumn("_chunk", F.ntile(n_files).over(Window.orderBy(order_col)))
    for i in range(1, n_files + 1):
        (ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1)
         .write.parquet(f"{path}/part-{i:03d}"))
        if flat_dir:
            _copy_chunk(path, i, flat_dir)


def _copy_chunk(staged, i, landing):
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(f"{staged}/part-{i:03d}"):
        if name.endswith(".parquet"):
            shutil.copy(f"{staged}/part-{i:03d}/{name}", f"{landing}/part-{i:03d}.parquet")


def _landing_with_restart(spark, table, order_col, base, run, n_files=4):
    """Land the first half of the files, run, land the rest, run again."""
    src = read_table(spark, base, table)
    staged = run_dir(spark, f"staged_{table}")
    _land(spark, src, order_col, n_files, staged)
    landing = run_dir(spark, f"landing_{table}")
    half = n_files // 2
    for i in range(1, n_files + 1):
        if i == half + 1:
            run(landing)
        _copy_chunk(staged, i, landing)
    return run(landing)


def test_bronze_stream_restart_no_loss_no_dupes(spark, odd):
    root = run_dir(spark, "bronze_stream_test")
    out = _landing_with_restart(
        spark, "pings", "arrival_ts", odd,
        lambda land: sp.bronze_stream(spark, land, f"{root}/ck", f"{root}/out", max_files=1))
    src = read_table(spark, odd, "pings")
    assert out.count() == src.count()
    assert out.select(*PING_COLUMNS).exceptAll(src).count() == 0


def test_dedup_stream_restart(spark, odd):
    root = run_dir(spark, "dedup_stream_test")
    out = _landing_with_restart(
        spark, "pings", "arrival_ts", odd,
        lambda land: sp.dedup_stream(spark, land, f"{root}/ck", f"{root}/out", max_files=1))
    src = read_table(spark, odd, "pings")
    assert out.count() == out.select("ping_id").distinct().count()
    assert out.count() == src.select("ping_id").distinct().count()


def test_activity_windows_within_bounds(spark, sf01):
    root = run_dir(spark, "activity_test")
    out = _landing_with_restart(
        spark, "pings", "arrival_ts", sf01,
        lambda land: sp.activity_stream(spark, land, root, max_files=1))
    exp = duckdb.sql(f"""
        SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) AS ws, count(DISTINCT ping_id),
               count(DISTINCT driver_id), count(DISTINCT ping_id) FILTER (WHERE trip_id IS NOT NULL)
        FROM '{sf01}/pings.parquet' GROUP BY 1""").fetchall()
    upper = {r[0].replace(tzinfo=None): r[1:] for r in exp}
    got = {r.window_start: (r.n_pings, r.n_drivers, r.n_on_trip) for r in out.collect()}
    assert set(got) <= set(upper)
    for k, v in got.items():
        assert all(a <= b for a, b in zip(v, upper[k]))
    assert set(got) == set(upper)
    written = spark.read.parquet(f"{root}/out")
    times_written = written.groupBy("window_start").agg(F.countDistinct("batch_id").alias("n"), F.max("window_end").alias("e"))
    newest = written.sparkSession.read.parquet(f"{root}/dedup").agg(F.max("event_ts")).first()[0]
    assert times_written.filter(F.col("n") > 1).isEmpty()
    assert times_written.filter(F.col("e") > F.lit(newest)).isEmpty()


def test_sliding_speed_matches_sql(spark, sf01):
    root = run_dir(spark, "sliding_test")
    out = _landing_with_restart(
        spark, "pings", "arrival_ts", sf01,
        lambda land: sp.sliding_speed_stream(spark, land, root, max_files=1))
    sql = """
    WITH p AS (SELECT DISTINCT ON (ping_id) * FROM pings WHERE speed_kmh IS NOT NULL),
    w AS (SELECT driver_id, speed_kmh,
                 unnest([time_bucket(INTERVAL 5 MINUTE, event_ts),
                         time_bucket(INTERVAL 5 MINUTE, event_ts) - INTERVAL 5 MINUTE]) AS ws
          FROM p)
    SELECT driver_id, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end,
           count(*) AS n_pings, avg(speed_kmh) AS avg_speed, max(speed_kmh) AS max_speed
    FROM w GROUP BY 1, 2
    """
    assert_matches_sql(out.select("driver_id", "window_start", "window_end", "n_pings",
                                  "avg_speed", "max_speed"), sql, sf01)


def test_driver_state_matches_batch(spark, sf01):
    root = run_dir(spark, "state_test")
    out = _landing_with_restart(
        spark, "pings", "arrival_ts", sf01,
        lambda land: sp.driver_state_stream_run(spark, land, root, max_files=1))
    sql = """
    WITH p AS (SELECT DISTINCT ON (ping_id) * FROM pings),
    l AS (SELECT driver_id, lat, lon, row_number() OVER (PARTITION BY driver_id
                 ORDER BY event_ts DESC, ping_id DESC) AS rn FROM p)
    SELECT driver_id, count(*) AS n_pings, count(DISTINCT trip_id) AS n_trips,
           min(event_ts) AS first_seen, max(event_ts) AS last_seen,
           any_value(l.lat) AS last_lat, any_value(l.lon) AS last_lon, max(speed_kmh) AS max_speed
    FROM p JOIN (SELECT * FROM l WHERE rn = 1) l USING (driver_id) GROUP BY driver_id
    """
    assert_matches_sql(out.select("driver_id", "n_pings", "n_trips", "first_seen", "last_seen",
                                  "last_lat", "last_lon", "max_speed"), sql, sf01)


def test_driver_state_remembers_trips_after_long_gaps(spark, tmp_path):
    """Made-up pings: one trip shows up again three weeks later, in another file."""
    land = tmp_path / "land"
    for number, day in enumerate(["2026-01-01", "2026-01-09", "2026-01-22"]):
        rows = spark.createDataFrame([(10 * number + i, 1, trip) for i, trip in enumerate([5, 6 + number, None])],
                                     "ping_id long, driver_id long, trip_id long")
        rows = rows.selectExpr("*", f"timestamp'{day} 10:00:00' AS event_ts", f"timestamp'{day} 10:00:01' AS arrival_ts",
                               "1.0D AS lat", "2.0D AS lon", "3.0D AS speed_kmh", "'{}' AS payload")
        rows.coalesce(1).write.parquet(f"{tmp_path}/part-{number + 1:03d}")
        _copy_chunk(str(tmp_path), number + 1, str(land))
    state, = sp.driver_state_stream_run(spark, str(land), f"{tmp_path}/run", max_files=1).collect()
    assert (state.n_pings, state.n_trips) == (9, 4)


def test_payment_join_matches_sql(spark, sf01):
    root = run_dir(spark, "payjoin_test")
    trips_land = run_dir(spark, "landing_trips_pj")
    pays_land = run_dir(spark, "landing_pay_pj")
    _land(spark, read_table(spark, sf01, "trips"), "published_at", 3,
          run_dir(spark, "staged_trips_pj"), trips_land)
    _land(spark, read_table(spark, sf01, "payments"), "paid_at", 3,
          run_dir(spark, "staged_pay_pj"), pays_land)
    out = st.payment_join_stream(spark, trips_land, root, max_files=1, payments_dir=pays_land)
    assert_matches_sql(out, st.TRIP_PAYMENT_STREAM_JOIN_SQL, sf01)


def test_silver_stream_equals_silver_build(spark, sf001):
    root = run_dir(spark, "silver_stream_test")
    zones = Tables(spark, sf001).zones
    out = _landing_with_restart(
        spark, "trips", "published_at", sf001,
        lambda land: st.silver_stream(spark, land, root, zones, max_files=1))
    assert_matches_sql(out, silver.SILVER_TRIPS_SQL, sf001)


@pytest.fixture(scope="module")
def in_folders(spark, sf001):
    """The landed tables, each a folder of several files instead of one file."""
    base = run_dir(spark, "in_folders")
    for table in ("pings", "trips", "payments", "zones"):
        read_table(spark, sf001, table).repartition(3).write.parquet(table_path(base, table))
    return base


@pytest.mark.parametrize("job", [
    sp.driver_speed_sliding_stream,
    sp.driver_state_stream,
    sp.pings_bronze_stream,
    sp.pings_dedup_stream,
    st.trip_payment_stream_join,
    st.trips_gold_stream,
    st.trips_silver_stream,
    sp.zone_activity_windows_stream,
])
def test_tables_in_folders_stream_like_single_files(spark, sf001, in_folders, job):
    expected = spark_rows(job(spark, sf001))
    assert expected and spark_rows(job(spark, in_folders)) == expected
