"""Structured Streaming jobs over the trip and payment feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.lakehouse import (gold_store, gold_view, merge_trip_batch, quarantine_batch, refresh_gold,
                                      silver_view, trip_store)
from ridelake.session import run_dir
from ridelake.sources.snapshots import SnapshotTable
from ridelake.sources.tables import SCHEMAS, Tables
from ridelake.streaming.common import file_stream, run_until_caught_up

# Watermark delays: trip versions publish up to five days late and payments
# settle within hours, so six days keeps every match while bounding state.
JOIN_LATENESS = "6 days"


def payment_join_stream(spark: SparkSession, source_dir: str, root: str,
                        trips_glob: str | None = None, payments_glob: str | None = None,
                        max_files: int | None = None,
                        payments_dir: str | None = None) -> DataFrame:
    """Captures paid within two hours after the trip's dropoff, joined as two streams.

    Both sides carry an event-time watermark, and the join condition bounds
    how far apart matching rows can be, so Spark drops join state once the
    watermarks pass it.  The trip side collapses versions that agree on
    dropoff_ts before joining.
    """
    trips = file_stream(spark, "trips", source_dir, trips_glob, max_files)
    payments = file_stream(spark, "payments", payments_dir or source_dir, payments_glob,
                           max_files)
    t = (trips.filter((F.col("trip_status") == "completed") & F.col("dropoff_ts").isNotNull())
         .select("trip_id", "dropoff_ts")
         .withWatermark("dropoff_ts", JOIN_LATENESS)
         .dropDuplicatesWithinWatermark(["trip_id", "dropoff_ts"]))
    p = (payments.filter(F.col("pay_status") == "captured")
         .select(F.col("trip_id").alias("p_trip_id"), "payment_id", "paid_at", "amount")
         .withWatermark("paid_at", JOIN_LATENESS))
    cond = ((F.col("trip_id") == F.col("p_trip_id"))
            & (F.col("paid_at") >= F.col("dropoff_ts"))
            & (F.col("paid_at") <= F.col("dropoff_ts") + F.expr("INTERVAL 2 HOURS")))
    joined = t.join(p, cond, "inner").select(
        "trip_id", "dropoff_ts", "payment_id", "paid_at", "amount",
        ((F.unix_micros("paid_at") - F.unix_micros("dropoff_ts")) / 1e6).alias("delay_s"))
    out = f"{root}/out"
    run_until_caught_up(joined.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", f"{root}/checkpoint")
                        .option("path", out), "trip_payment_join")
    return spark.read.parquet(out)


def trip_payment_stream_join(spark: SparkSession, base: str) -> DataFrame:
    """Join the landed trip and payment files of ``base`` as streams."""
    return payment_join_stream(spark, base, run_dir(spark, "trip_payment_join"),
                               trips_glob="trips.parquet", payments_glob="payments.parquet")


def silver_stream(spark: SparkSession, source_dir: str, root: str, zones: DataFrame,
                  glob: str | None = None, max_files: int | None = None,
                  merged: Callable[[SnapshotTable], object] | None = None) -> DataFrame:
    """Merge each micro-batch of published trips into the trip store.

    Invalid versions go to the quarantine table under their batch's id.
    ``merged`` is called with the store after every batch.

    The merge is idempotent (newest updated_at wins, equal or older records
    change nothing), so a batch applied again after a restart, even one
    that was written but not yet recorded in the checkpoint, leaves the
    table as it was.
    """
    store = trip_store(spark, f"{root}/store")
    if store.latest_version() is None:
        store.commit(spark.createDataFrame([], SCHEMAS["trips"]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_trip_batch(store, batch)
        quarantine_batch(batch, zones, f"{root}/quarantine/batch_id={batch_id}")
        if merged:
            merged(store)

    trips = file_stream(spark, "trips", source_dir, glob, max_files)
    run_until_caught_up(trips.writeStream.option("checkpointLocation", f"{root}/checkpoint")
                        .foreachBatch(merge), "trips_silver")
    return silver_view(store.read(), zones)


def gold_stream(spark: SparkSession, source_dir: str, root: str, zones: DataFrame,
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the zone daily gold table current while trips stream into the store.

    After each micro-batch only the gold rows that its row changes touch are
    updated.  A batch that runs again, whether or not gold had been written,
    counts nothing twice.
    """
    gold = gold_store(spark, f"{root}/gold")
    silver_stream(spark, source_dir, root, zones, glob, max_files,
                  merged=lambda store: refresh_gold(gold, store, zones))
    return gold_view(gold, zones)


def trips_gold_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the trips of ``base`` into silver and gold; return gold."""
    zones = Tables(spark, base).zones
    return gold_stream(spark, base, run_dir(spark, "trips_gold_stream"), zones, glob="trips.parquet")


def trips_silver_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the bronze-to-silver trip flow as a stream over ``base``; return silver."""
    zones = Tables(spark, base).zones
    return silver_stream(spark, base, run_dir(spark, "trips_silver_stream"), zones,
                         glob="trips.parquet")


TRIP_PAYMENT_STREAM_JOIN_SQL = """
WITH t AS (SELECT DISTINCT trip_id, dropoff_ts FROM trips
           WHERE trip_status = 'completed' AND dropoff_ts IS NOT NULL),
p AS (SELECT * FROM payments WHERE pay_status = 'captured')
SELECT t.trip_id, t.dropoff_ts, p.payment_id, p.paid_at, p.amount,
       (epoch_us(p.paid_at) - epoch_us(t.dropoff_ts)) / 1e6 AS delay_s
FROM t JOIN p ON p.trip_id = t.trip_id
 AND p.paid_at BETWEEN t.dropoff_ts AND t.dropoff_ts + INTERVAL 2 HOUR
"""
