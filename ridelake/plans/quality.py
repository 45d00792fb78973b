"""Data quality monitoring: referential orphans and per-column feed metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import scratch_root
from ridelake.sources.tables import TRIP_COLUMNS, Tables

STANDARD_PAYMENT_TYPES = ["card", "cash", "wallet", "unknown"]


def _known_drivers(t: Tables) -> DataFrame:
    return (t.drivers.select("driver_id")
            .unionByName(t.driver_updates.select("driver_id")).distinct())


def _orphans(rows: DataFrame, column: str, known: DataFrame, known_col: str,
             ref: str) -> DataFrame:
    """Distinct source rows whose ``column`` is non-null and not in ``known``.

    The anti join runs first, so only the (rare) orphan rows are made
    distinct and counted, never the whole source table.
    """
    missing = (rows.filter(F.col(column).isNotNull())
               .join(known.select(F.col(known_col).alias(column)), column, "left_anti")
               .distinct())
    return (missing.groupBy(F.col(column).cast("long").alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(ref).alias("ref"), "missing_id", "n_rows"))


def orphan_reference_report(spark: SparkSession, base: str) -> DataFrame:
    """References that point nowhere, per check and missing id."""
    t = Tables(spark, base)
    zones = t.zones.select("zone_id")
    trip_ids = t.trips.select("trip_id")
    riders = t.riders.select("rider_id")
    parts = [
        _orphans(t.trips, "driver_id", _known_drivers(t), "driver_id", "trips.driver_id"),
        _orphans(t.trips, "rider_id", riders, "rider_id", "trips.rider_id"),
        _orphans(t.trips, "pickup_zone", zones, "zone_id", "trips.pickup_zone"),
        _orphans(t.trips, "dropoff_zone", zones, "zone_id", "trips.dropoff_zone"),
        _orphans(t.payments, "trip_id", trip_ids, "trip_id", "payments.trip_id"),
        _orphans(t.feedback, "trip_id", trip_ids, "trip_id", "feedback.trip_id"),
        _orphans(t.feedback, "rider_id", riders, "rider_id", "feedback.rider_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_metrics(t: Tables) -> DataFrame:
    """One row per metric over all raw trip rows: (metric, value)."""
    trips = t.trips
    zones = t.zones.select("zone_id")
    drivers = _known_drivers(t).withColumn("_driver_known", F.lit(True))
    riders = t.riders.select("rider_id").withColumn("_rider_known", F.lit(True))
    pz = zones.select(F.col("zone_id").alias("_pz"), F.lit(True).alias("_pz_known"))
    dz = zones.select(F.col("zone_id").alias("_dz"), F.lit(True).alias("_dz_known"))
    flagged = (trips.join(pz, trips["pickup_zone"] == pz["_pz"], "left")
               .join(dz, trips["dropoff_zone"] == dz["_dz"], "left")
               .join(drivers, "driver_id", "left")
               .join(riders, "rider_id", "left"))
    late = (F.unix_micros("published_at") - F.unix_micros("updated_at")) > 3_600_000_000
    metrics = {
        "rows": F.count(F.lit(1)),
        "negative_distance": F.count(F.when(F.col("distance_km") < 0, 1)),
        "negative_fare": F.count(F.when(F.col("fare_amount") < 0, 1)),
        "dropoff_before_pickup": F.count(F.when(F.col("dropoff_ts") < F.col("pickup_ts"), 1)),
        "unknown_pickup_zone": F.count(F.when(F.col("pickup_zone").isNotNull()
                                              & F.col("_pz_known").isNull(), 1)),
        "unknown_dropoff_zone": F.count(F.when(F.col("dropoff_zone").isNotNull()
                                               & F.col("_dz_known").isNull(), 1)),
        "orphan_driver": F.count(F.when(F.col("driver_id").isNotNull()
                                        & F.col("_driver_known").isNull(), 1)),
        "orphan_rider": F.count(F.when(F.col("rider_id").isNotNull()
                                       & F.col("_rider_known").isNull(), 1)),
        "late_published": F.count(F.when(late, 1)),
        "nonstandard_payment_type": F.count(F.when(
            F.col("payment_type").isNotNull()
            & ~F.col("payment_type").isin(STANDARD_PAYMENT_TYPES), 1)),
    }
    for c in TRIP_COLUMNS:
        metrics[f"null_{c}"] = F.count(F.when(F.col(c).isNull(), 1))
    wide = flagged.agg(*[expr.cast("long").alias(name) for name, expr in metrics.items()])
    stacked = _stack(wide, list(metrics))
    counts = _stack(trips.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")),
                    ["distinct_rows"]).unionByName(
        _stack(trips.agg(F.countDistinct("trip_id").alias("distinct_trips")),
               ["distinct_trips"]))
    parts = stacked.unionByName(counts)

    def pick(name):
        return F.sum(F.when(F.col("metric") == name, F.col("value")))

    derived = parts.agg(
        (pick("rows") - pick("distinct_rows")).alias("exact_duplicates"),
        (pick("distinct_rows") - pick("distinct_trips")).alias("superseded_versions"))
    return (parts.filter(F.col("metric") != "distinct_rows")
            .unionByName(_stack(derived, ["exact_duplicates", "superseded_versions"])))


def _stack(wide: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named values into (metric, value) rows."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"),
                                         F.col(n).cast("long").alias("value")) for n in names]))
    return wide.select(pairs.alias("m")).select("m.metric", "m.value")


def data_quality_report(spark: SparkSession, base: str, history_dir: str | None = None) -> DataFrame:
    """Compute the trip feed quality metrics and append them to a history table.

    The history table (``history_dir``, by default under the scratch root)
    is keyed by the run time, so a dashboard can chart every metric over runs.
    """
    metrics = quality_metrics(Tables(spark, base))
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    target = history_dir or f"{scratch_root(spark)}/data_quality_history"
    snapshot = metrics.withColumn("run_at", F.lit(run_at).cast("timestamp"))
    snapshot.write.mode("append").parquet(target)
    latest = spark.read.parquet(target).filter(F.col("run_at") == F.lit(run_at).cast("timestamp"))
    return latest.select("metric", "value")


ORPHAN_REFERENCE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips), p AS (SELECT DISTINCT * FROM payments),
f AS (SELECT DISTINCT * FROM feedback),
kd AS (SELECT driver_id FROM drivers UNION SELECT driver_id FROM driver_updates)
SELECT 'trips.driver_id' AS ref, CAST(driver_id AS BIGINT) AS missing_id, count(*) AS n_rows
FROM t WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM kd) GROUP BY 1, 2
UNION ALL
SELECT 'trips.rider_id', CAST(rider_id AS BIGINT), count(*) FROM t
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders) GROUP BY 1, 2
UNION ALL
SELECT 'trips.pickup_zone', CAST(pickup_zone AS BIGINT), count(*) FROM t
WHERE pickup_zone IS NOT NULL AND pickup_zone NOT IN (SELECT zone_id FROM zones) GROUP BY 1, 2
UNION ALL
SELECT 'trips.dropoff_zone', CAST(dropoff_zone AS BIGINT), count(*) FROM t
WHERE dropoff_zone IS NOT NULL AND dropoff_zone NOT IN (SELECT zone_id FROM zones) GROUP BY 1, 2
UNION ALL
SELECT 'payments.trip_id', CAST(trip_id AS BIGINT), count(*) FROM p
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips) GROUP BY 1, 2
UNION ALL
SELECT 'feedback.trip_id', CAST(trip_id AS BIGINT), count(*) FROM f
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips) GROUP BY 1, 2
UNION ALL
SELECT 'feedback.rider_id', CAST(rider_id AS BIGINT), count(*) FROM f
WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders) GROUP BY 1, 2
"""

DATA_QUALITY_REPORT_SQL = """
WITH kd AS (SELECT driver_id FROM drivers UNION SELECT driver_id FROM driver_updates),
w AS (
  SELECT count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM trips)) AS distinct_trips,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS exact_duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))
      - (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM trips)) AS superseded_versions,
    count(*) FILTER (WHERE trip_id IS NULL) AS null_trip_id,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_at,
    count(*) FILTER (WHERE driver_id IS NULL) AS null_driver_id,
    count(*) FILTER (WHERE rider_id IS NULL) AS null_rider_id,
    count(*) FILTER (WHERE pickup_ts IS NULL) AS null_pickup_ts,
    count(*) FILTER (WHERE dropoff_ts IS NULL) AS null_dropoff_ts,
    count(*) FILTER (WHERE pickup_zone IS NULL) AS null_pickup_zone,
    count(*) FILTER (WHERE dropoff_zone IS NULL) AS null_dropoff_zone,
    count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
    count(*) FILTER (WHERE distance_km IS NULL) AS null_distance_km,
    count(*) FILTER (WHERE fare_amount IS NULL) AS null_fare_amount,
    count(*) FILTER (WHERE tip_amount IS NULL) AS null_tip_amount,
    count(*) FILTER (WHERE tolls_amount IS NULL) AS null_tolls_amount,
    count(*) FILTER (WHERE congestion_fee IS NULL) AS null_congestion_fee,
    count(*) FILTER (WHERE payment_type IS NULL) AS null_payment_type,
    count(*) FILTER (WHERE trip_status IS NULL) AS null_trip_status,
    count(*) FILTER (WHERE published_at IS NULL) AS null_published_at,
    count(*) FILTER (WHERE source_file IS NULL) AS null_source_file,
    count(*) FILTER (WHERE distance_km < 0) AS negative_distance,
    count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
    count(*) FILTER (WHERE dropoff_ts < pickup_ts) AS dropoff_before_pickup,
    count(*) FILTER (WHERE pickup_zone IS NOT NULL
                     AND pickup_zone NOT IN (SELECT zone_id FROM zones)) AS unknown_pickup_zone,
    count(*) FILTER (WHERE dropoff_zone IS NOT NULL
                     AND dropoff_zone NOT IN (SELECT zone_id FROM zones)) AS unknown_dropoff_zone,
    count(*) FILTER (WHERE driver_id IS NOT NULL
                     AND driver_id NOT IN (SELECT driver_id FROM kd)) AS orphan_driver,
    count(*) FILTER (WHERE rider_id IS NOT NULL
                     AND rider_id NOT IN (SELECT rider_id FROM riders)) AS orphan_rider,
    count(*) FILTER (WHERE epoch_us(published_at) - epoch_us(updated_at) > 3600000000)
      AS late_published,
    count(*) FILTER (WHERE payment_type IS NOT NULL
                     AND payment_type NOT IN ('card', 'cash', 'wallet', 'unknown'))
      AS nonstandard_payment_type
  FROM trips)
SELECT metric, CAST(value AS BIGINT) AS value FROM (UNPIVOT w ON COLUMNS(*) INTO NAME metric VALUE value)
"""
