"""Structured Streaming jobs over the GPS ping feed.

Each job takes the folder the ping files land in (and an optional file
name pattern), a checkpoint folder and an output folder, runs until it has
caught up with the landed files, and can be started again later from the
same checkpoint: it then processes only files that arrived since.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ridelake.operators.versions import latest_by
from ridelake.session import run_dir
from ridelake.sources.tables import PING_COLUMNS
from ridelake.streaming.common import changelog_writer, file_stream, run_until_caught_up

REDELIVERY_HORIZON = "4 days"


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return f"{root}/checkpoint", f"{root}/out"


def bronze_stream(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                  glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append every landed ping row, unchanged, to a bronze table by ingest date."""
    pings = file_stream(spark, "pings", source_dir, glob, max_files)
    rows = pings.withColumn("ingest_date", F.to_date("arrival_ts"))
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", out_dir)
                        .partitionBy("ingest_date"), "pings_bronze")
    return spark.read.parquet(out_dir).select(*PING_COLUMNS, "ingest_date")


def pings_bronze_stream(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the landed ping files of ``base`` into a bronze table; return it."""
    checkpoint, out = _dirs(spark, "pings_bronze")
    return bronze_stream(spark, base, checkpoint, out, glob="pings.parquet")


def deduplicated(pings: DataFrame) -> DataFrame:
    """Drop redelivered pings; state for a ping_id expires after the horizon."""
    return (pings.withWatermark("event_ts", REDELIVERY_HORIZON)
            .dropDuplicatesWithinWatermark(["ping_id"]))


def dedup_stream(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str,
                 glob: str | None = None, max_files: int | None = None) -> DataFrame:
    pings = file_stream(spark, "pings", source_dir, glob, max_files)
    run_until_caught_up(deduplicated(pings).writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", out_dir),
                        "pings_dedup")
    return spark.read.parquet(out_dir).select(*PING_COLUMNS)


def pings_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the pings of ``base`` writing each ping_id once; return the output table."""
    checkpoint, out = _dirs(spark, "pings_dedup")
    return dedup_stream(spark, base, checkpoint, out, glob="pings.parquet")


def dedup_table_stream(spark: SparkSession, dedup_dir: str) -> DataFrame:
    """Stream the rows of a deduplicated ping table as they are committed."""
    return file_stream(spark, "pings", dedup_dir)


def activity_stream(spark: SparkSession, source_dir: str, root: str, glob: str | None = None,
                    max_files: int | None = None, lateness: str = "10 minutes",
                    slot: str = "15 minutes") -> DataFrame:
    """15-minute activity counts per window, closed after a 10-minute watermark.

    Two chained queries: the first writes each ping_id once to a
    deduplicated table; the second counts that table per (window, driver) and
    appends a window's rows once the watermark has passed its end, after which
    they never change.  Windows still open when the stream has caught up are
    counted from the table for the result, but not appended: a later run does
    that when they close.
    """
    dedup_stream(spark, source_dir, f"{root}/dedup_checkpoint", f"{root}/dedup", glob, max_files)

    def per_driver(pings: DataFrame) -> DataFrame:
        return (pings.groupBy(F.window("event_ts", slot).alias("w"), "driver_id")
                .agg(F.count(F.lit(1)).alias("n_pings"), F.count("trip_id").alias("n_on_trip"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "driver_id", "n_pings", "n_on_trip"))

    closing = per_driver(dedup_table_stream(spark, f"{root}/dedup").withWatermark("event_ts", lateness))
    run_until_caught_up(closing.writeStream.outputMode("append")
                        .option("checkpointLocation", f"{root}/checkpoint")
                        .foreachBatch(changelog_writer(f"{root}/out")), "zone_activity")
    closed = spark.read.parquet(f"{root}/out").drop("batch_id")
    still_open = per_driver(spark.read.parquet(f"{root}/dedup")).join(
        closed.select("window_start").distinct(), "window_start", "left_anti")
    return (closed.unionByName(still_open).groupBy("window_start", "window_end")
            .agg(F.sum("n_pings").alias("n_pings"),
                 F.count(F.lit(1)).alias("n_drivers"),
                 F.sum("n_on_trip").alias("n_on_trip")))


def zone_activity_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    """Live 15-minute ping, driver and on-trip counts from the ping stream."""
    return activity_stream(spark, base, run_dir(spark, "zone_activity"), glob="pings.parquet")


def sliding_speed_stream(spark: SparkSession, source_dir: str, root: str,
                         glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-driver speed over 10-minute windows sliding every 5 minutes.

    Runs in update mode: every micro-batch appends the windows it changed to
    a changelog, and readers take each window's latest row.  The watermark
    (4 days) bounds the state while still counting every late ping.
    """
    dedup_stream(spark, source_dir, f"{root}/dedup_checkpoint", f"{root}/dedup", glob, max_files)
    pings = dedup_table_stream(spark, f"{root}/dedup")
    agg = (pings.withWatermark("event_ts", REDELIVERY_HORIZON)
           .filter(F.col("speed_kmh").isNotNull())
           .groupBy(F.window("event_ts", "10 minutes", "5 minutes").alias("w"), "driver_id")
           .agg(F.count(F.lit(1)).alias("n_pings"), F.avg("speed_kmh").alias("avg_speed"),
                F.max("speed_kmh").alias("max_speed"))
           .select("driver_id", F.col("w.start").alias("window_start"),
                   F.col("w.end").alias("window_end"), "n_pings", "avg_speed", "max_speed"))
    run_until_caught_up(agg.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{root}/checkpoint")
                        .foreachBatch(changelog_writer(f"{root}/out")), "driver_speed_sliding")
    return latest_by(spark.read.parquet(f"{root}/out"), ["driver_id", "window_start"],
                     ["batch_id"]).drop("batch_id")


def driver_speed_sliding_stream(spark: SparkSession, base: str) -> DataFrame:
    return sliding_speed_stream(spark, base, run_dir(spark, "driver_speed_sliding"),
                                glob="pings.parquet")


STATE_SCHEMA = ("n_pings long, first_seen timestamp, last_seen timestamp, last_ping_id long, "
                "last_lat double, last_lon double, max_speed double")
OUTPUT_SCHEMA = ("driver_id long, n_pings long, first_seen timestamp, "
                 "last_seen timestamp, last_lat double, last_lon double, max_speed double")


def _update_driver_state(key, batches, state):
    """Fold a driver's new pings into its running state and emit the state."""
    (driver_id,) = key
    if state.exists:
        n, first, last, last_id, lat, lon, vmax = state.get
        first, last = pd.Timestamp(first), pd.Timestamp(last)
    else:
        n, first, last, last_id, lat, lon, vmax = 0, None, None, None, None, None, None
    for pdf in batches:
        n += len(pdf)
        ev = pd.to_datetime(pdf["event_ts"])
        bmin, bmax = ev.min(), ev.max()
        first = bmin if first is None else min(first, bmin)
        best = pdf.assign(ev=ev).sort_values(["ev", "ping_id"]).iloc[-1]
        if last is None or (best.ev, best.ping_id) > (last, last_id):
            last, last_id, lat, lon = best.ev, int(best.ping_id), float(best.lat), float(best.lon)
        speeds = pdf["speed_kmh"].dropna()
        if len(speeds):
            vmax = float(speeds.max()) if vmax is None else max(vmax, float(speeds.max()))
    state.update((n, first, last, last_id, lat, lon, vmax))
    yield pd.DataFrame([{"driver_id": driver_id, "n_pings": n, "first_seen": first, "last_seen": last, "last_lat": lat,
                         "last_lon": lon, "max_speed": vmax}])


def driver_state_stream_run(spark: SparkSession, source_dir: str, root: str,
                            glob: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Running per-driver state (counts, last position, top speed) across batches.

    Trips are counted by a second query that writes each pair of driver and trip
    once, however far apart its pings are: no driver's state has to list them.
    """
    dedup_stream(spark, source_dir, f"{root}/dedup_checkpoint", f"{root}/dedup", glob, max_files)
    pings = dedup_table_stream(spark, f"{root}/dedup")
    states = (pings.groupBy("driver_id")
              .applyInPandasWithState(_update_driver_state, OUTPUT_SCHEMA, STATE_SCHEMA,
                                      "update", GroupStateTimeout.NoTimeout))
    run_until_caught_up(states.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{root}/checkpoint")
                        .foreachBatch(changelog_writer(f"{root}/out")), "driver_state")
    driven = (dedup_table_stream(spark, f"{root}/dedup").filter(F.col("trip_id").isNotNull())
              .select("driver_id", "trip_id").dropDuplicates())
    run_until_caught_up(driven.writeStream.outputMode("append")
                        .option("checkpointLocation", f"{root}/trips_checkpoint")
                        .foreachBatch(changelog_writer(f"{root}/trips")), "driver_trips")
    n_trips = spark.read.parquet(f"{root}/trips").groupBy("driver_id").agg(
        F.count("trip_id").alias("n_trips"))
    return (latest_by(spark.read.parquet(f"{root}/out"), ["driver_id"], ["batch_id"])
            .join(n_trips, "driver_id", "left")
            .select("driver_id", "n_pings", F.coalesce("n_trips", F.lit(0)).alias("n_trips"),
                    "first_seen", "last_seen", "last_lat", "last_lon", "max_speed"))


def driver_state_stream(spark: SparkSession, base: str) -> DataFrame:
    return driver_state_stream_run(spark, base, run_dir(spark, "driver_state"),
                                   glob="pings.parquet")
