"""What was known of a payment card just before each of its payments, for fraud models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.temporal import totals_before
from ridelake.plans.silver import current_trips
from ridelake.session import run_dir
from ridelake.sources.tables import Tables

TOTALS = ["payments", "failed", "amounts", "riders"]


def card_events(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """All that changes or asks for a card's history, one row per event.

    Each payment is an event at its own time.  A second one 24 hours earlier only
    asks what was known then: the difference counts the failures of the last
    day.  A rider's first payment with a card is where the card's number of
    riders grows.
    """
    riders = current_trips(trips.select("trip_id", "updated_at", "rider_id"))
    zero, no_amount = F.lit(0).cast("long"), F.lit(0).cast("decimal(28,2)")
    made = payments.select(
        "card_hash", "payment_id", F.lit(True).alias("is_payment"), F.col("paid_at").alias("ts"), "paid_at",
        F.lit(1).cast("long").alias("payments"),
        F.when(F.col("pay_status") == "failed", 1).otherwise(0).cast("long").alias("failed"),
        F.col("amount").cast("decimal(28,2)").alias("amounts"), zero.alias("riders"))
    a_day_before = made.select(
        "card_hash", "payment_id", F.lit(False).alias("is_payment"),
        (F.col("ts") - F.expr("INTERVAL 24 HOURS")).alias("ts"), F.lit(None).cast("timestamp").alias("paid_at"),
        zero.alias("payments"), zero.alias("failed"), no_amount.alias("amounts"), zero.alias("riders"))
    first_rides = (payments.select("card_hash", "trip_id", "paid_at").join(riders, "trip_id")
                   .filter("rider_id IS NOT NULL").groupBy("card_hash", "rider_id").agg(F.min("paid_at").alias("ts"))
                   .select("card_hash", F.lit(None).cast("long").alias("payment_id"),
                           F.lit(False).alias("is_payment"), "ts", F.lit(None).cast("timestamp").alias("paid_at"),
                           zero.alias("payments"), zero.alias("failed"), no_amount.alias("amounts"),
                           F.lit(1).cast("long").alias("riders")))
    return made.unionByName(a_day_before).unionByName(first_rides)


def card_history(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Per payment, counts over the payments its card made strictly before it.

    Later payments never change a row, and payments at the same instant don't
    see each other.  Without earlier payments the counts are 0, and
    ``mean_amount`` and ``gap_s`` null.
    """
    events = card_events(payments, trips).withColumn("last_paid", F.col("paid_at"))
    known = totals_before(events, "card_hash", "ts", TOTALS, "last_paid").filter("payment_id IS NOT NULL")
    own = lambda c: F.max(F.when(F.col("is_payment"), F.col(c)))
    day_before = F.max(F.when(~F.col("is_payment"), F.col("failed")))
    rows = known.groupBy("payment_id").agg(
        own("paid_at").alias("paid_at"), own("payments").alias("prior_payments"),
        (own("failed") - day_before).alias("failed_24h"), own("amounts").alias("amounts"),
        own("last_paid").alias("last_paid"), own("riders").alias("prior_riders"))
    gap = (F.unix_micros("paid_at") - F.unix_micros("last_paid")) / 1e6
    return rows.select("payment_id", "paid_at", "prior_payments", "failed_24h",
                       F.try_divide(F.col("amounts").cast("double"), "prior_payments").alias("mean_amount"),
                       gap.alias("gap_s"), "prior_riders")


def payment_features_asof(spark: SparkSession, base: str) -> DataFrame:
    """Write the feature table of all payments, each with its card's history; return it."""
    t = Tables(spark, base)
    path = f"{run_dir(spark, 'payment_features')}/features"
    card_history(t.payments, t.trips).write.parquet(path)
    return spark.read.parquet(path)


PAYMENT_FEATURES_SQL = """
WITH current AS (
  SELECT trip_id, rider_id FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
SELECT p.payment_id, p.paid_at, count(q.payment_id) AS prior_payments,
       count(q.payment_id) FILTER (q.pay_status = 'failed' AND q.paid_at >= p.paid_at - INTERVAL 24 HOUR)
         AS failed_24h,
       sum(q.amount)::DOUBLE / nullif(count(q.payment_id), 0) AS mean_amount,
       (epoch_us(p.paid_at) - epoch_us(max(q.paid_at))) / 1e6 AS gap_s,
       count(DISTINCT c.rider_id) AS prior_riders
FROM payments p
LEFT JOIN payments q ON q.card_hash = p.card_hash AND q.paid_at < p.paid_at
LEFT JOIN current c ON c.trip_id = q.trip_id
GROUP BY p.payment_id, p.paid_at
"""
