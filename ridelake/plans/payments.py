"""Payments: validation into silver, and reconciliation against trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.silver import silver_trips
from ridelake.plans.trip_reports import completed
from ridelake.session import run_dir
from ridelake.sources.tables import Tables, column_names

PAYMENT_COLUMNS = column_names("payments")
PAY_STATUSES = ["captured", "failed", "refunded"]


def validate_payments(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``reason``: the first broken rule, or null for a valid payment."""
    known = trips.select("trip_id").distinct().withColumn("_known", F.lit(True))
    checked = payments.join(known, "trip_id", "left")
    reason = (F.when(F.coalesce(F.upper(F.trim("currency")) != "EUR", F.lit(True)),
                     F.lit("bad_currency"))
              .when(~(F.col("amount") > 0), F.lit("bad_amount"))
              .when(~F.col("pay_status").isin(PAY_STATUSES), F.lit("bad_status"))
              .when(F.col("_known").isNull(), F.lit("unknown_trip")))
    return checked.withColumn("reason", reason).drop("_known")


def payments_silver_validate(spark: SparkSession, base: str) -> DataFrame:
    """Write valid payments to silver (currency standardized) and the rest to quarantine.

    One pass routes every payment by a ``table`` partition column; the silver
    part is returned.
    """
    t = Tables(spark, base)
    checked = validate_payments(t.payments, t.trips)
    routed = (checked
              .withColumn("currency", F.when(F.col("reason").isNull(), F.lit("EUR"))
                          .otherwise(F.col("currency")))
              .withColumn("table", F.when(F.col("reason").isNull(), F.lit("silver"))
                          .otherwise(F.lit("quarantine"))))
    path = run_dir(spark, "payments_silver")
    routed.write.mode("overwrite").partitionBy("table").parquet(path)
    written = spark.read.schema(routed.schema).parquet(path)
    return written.filter("table = 'silver'").select(*PAYMENT_COLUMNS)


def reconcile(silver: DataFrame, payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Classify each due trip, and each payment for an unknown trip, by settlement."""
    due = (completed(silver)
           .filter((F.col("fare_amount") > 0) & (F.col("payment_type") != "cash"))
           .select("trip_id",
                   F.round(F.col("fare_amount") + F.coalesce("tip_amount", F.lit(0.0))
                           + F.col("tolls_amount"), 2).cast("decimal(12,2)").alias("due")))
    per_trip = payments.groupBy("trip_id").agg(
        F.sum(F.when(F.col("pay_status") == "captured", F.col("amount"))).alias("cap"),
        F.sum(F.when(F.col("pay_status") == "refunded", F.col("amount"))).alias("ref"))
    orphans = (per_trip.select("trip_id")
               .join(trips.select("trip_id"), "trip_id", "left_anti")
               .select("trip_id", F.lit(None).cast("decimal(12,2)").alias("due"),
                       F.lit(True).alias("orphan")))
    rows = (due.withColumn("orphan", F.lit(False)).unionByName(orphans)
            .join(per_trip, "trip_id", "left"))
    captured = F.coalesce("cap", F.lit(0)).cast("decimal(12,2)")
    refunded = F.coalesce("ref", F.lit(0)).cast("decimal(12,2)")
    status = (F.when(F.col("orphan"), F.lit("orphan_payment"))
              .when(F.col("cap").isNull(), F.lit("unpaid"))
              .when(refunded > 0, F.lit("refunded"))
              .when(captured < F.col("due"), F.lit("short"))
              .when(captured > F.col("due"), F.lit("over"))
              .otherwise(F.lit("settled")))
    return rows.select("trip_id", "due", captured.alias("captured"),
                       refunded.alias("refunded"), status.alias("status"))


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Write the reconciliation table of paid trips and orphan payments; return it."""
    t = Tables(spark, base)
    columns = ["fare_amount", "tip_amount", "tolls_amount", "payment_type"]
    result = reconcile(silver_trips(t.trips, t.zones, columns), t.payments, t.trips)
    path = run_dir(spark, "payment_reconciliation")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PAYMENTS_SILVER_VALIDATE_SQL = """
SELECT payment_id, trip_id, paid_at, amount, 'EUR' AS currency, method, pay_status, card_hash,
       chargeback
FROM payments
WHERE upper(trim(currency)) = 'EUR' AND amount > 0
  AND pay_status IN ('captured', 'failed', 'refunded')
  AND trip_id IN (SELECT trip_id FROM trips)
"""

PAYMENT_RECONCILIATION_SQL = """
WITH cur AS (SELECT * FROM trips
             QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1),
s AS (SELECT *, CASE WHEN lower(trim(payment_type)) IN ('card', 'cash', 'wallet')
                     THEN lower(trim(payment_type)) ELSE 'unknown' END AS ptype
      FROM cur
      WHERE pickup_ts IS NOT NULL
        AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
        AND distance_km >= 0 AND distance_km <= 500 AND fare_amount >= 0
        AND pickup_zone IN (SELECT zone_id FROM zones)
        AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))),
due AS (SELECT trip_id,
               CAST(round(fare_amount + coalesce(tip_amount, 0) + tolls_amount, 2)
                    AS DECIMAL(12,2)) AS due, false AS orphan
        FROM s WHERE trip_status = 'completed' AND fare_amount > 0 AND ptype <> 'cash'),
p AS (SELECT trip_id, sum(amount) FILTER (WHERE pay_status = 'captured') AS cap,
             sum(amount) FILTER (WHERE pay_status = 'refunded') AS ref
      FROM payments GROUP BY 1),
o AS (SELECT trip_id, CAST(NULL AS DECIMAL(12,2)) AS due, true AS orphan FROM p
      WHERE trip_id NOT IN (SELECT trip_id FROM trips)),
r AS (SELECT * FROM (SELECT * FROM due UNION ALL SELECT * FROM o) LEFT JOIN p USING (trip_id))
SELECT trip_id, due, CAST(coalesce(cap, 0) AS DECIMAL(12,2)) AS captured,
       CAST(coalesce(ref, 0) AS DECIMAL(12,2)) AS refunded,
       CASE WHEN orphan THEN 'orphan_payment' WHEN cap IS NULL THEN 'unpaid'
            WHEN coalesce(ref, 0) > 0 THEN 'refunded'
            WHEN coalesce(cap, 0) < due THEN 'short'
            WHEN coalesce(cap, 0) > due THEN 'over' ELSE 'settled' END AS status
FROM r
"""
