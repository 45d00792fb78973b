"""Bronze to silver for trips: current version, validation, standardization.

The trip feed publishes a trip again whenever its fare, tip or status
changes, redelivers some records verbatim and lands some late.  The silver
table keeps, per ``trip_id``, the version with the largest ``updated_at``,
checks it against the validation rules and standardizes ``payment_type``.
Current trips that break a rule go to the quarantine table with the codes of
every rule they break, so silver and quarantine partition the current trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.versions import latest_by
from ridelake.session import run_dir
from ridelake.sources.tables import TRIP_COLUMNS, Tables

PAYMENT_TYPES = ["card", "cash", "wallet"]

SILVER_COLUMNS = [c for c in TRIP_COLUMNS if c not in ("published_at", "source_file")]
# What picks the current version of a trip and checks it.
CHECKED_COLUMNS = ["trip_id", "updated_at", "pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone",
                   "distance_km", "fare_amount", "trip_status"]


def current_trips(trips: DataFrame) -> DataFrame:
    """Per trip_id, the published version with the largest updated_at."""
    return latest_by(trips, ["trip_id"], ["updated_at"])


def standard_payment_type(col: Column) -> Column:
    """lower(trim(x)) when it is card, cash or wallet; otherwise 'unknown'."""
    cleaned = F.lower(F.trim(col))
    return F.when(cleaned.isin(PAYMENT_TYPES), cleaned).otherwise(F.lit("unknown"))


def _rules(pickup_known: Column, dropoff_known: Column) -> list[tuple[str, Column]]:
    completed = F.col("trip_status") == "completed"
    return [
        ("missing_pickup", F.col("pickup_ts").isNull()),
        ("bad_times", completed & (F.col("dropoff_ts").isNull()
                                   | (F.col("dropoff_ts") < F.col("pickup_ts")))),
        ("bad_distance", (F.col("distance_km") < 0) | (F.col("distance_km") > 500)),
        ("negative_fare", F.col("fare_amount") < 0),
        ("unknown_zone", ~pickup_known | (F.col("dropoff_zone").isNotNull() & ~dropoff_known)),
    ]


def with_reasons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons``: the codes of every validation rule the row breaks."""
    zone_ids = zones.select(F.col("zone_id")).distinct()
    pz = zone_ids.select(F.col("zone_id").alias("_pz"), F.lit(True).alias("_pz_known"))
    dz = zone_ids.select(F.col("zone_id").alias("_dz"), F.lit(True).alias("_dz_known"))
    flagged = (trips
               .join(pz, trips["pickup_zone"] == pz["_pz"], "left")
               .join(dz, trips["dropoff_zone"] == dz["_dz"], "left"))
    rules = _rules(F.coalesce(F.col("_pz_known"), F.lit(False)),
                   F.coalesce(F.col("_dz_known"), F.lit(False)))
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in rules])
    return (flagged
            .withColumn("reasons", F.filter(codes, lambda c: c.isNotNull()))
            .drop("_pz", "_pz_known", "_dz", "_dz_known"))


def standardize(current: DataFrame, columns: list[str] = SILVER_COLUMNS) -> DataFrame:
    """Silver projection of valid rows: payment_type standardized."""
    return current.select(*[standard_payment_type(F.col(c)).alias(c) if c == "payment_type" else c
                            for c in columns])


def silver_trips(trips: DataFrame, zones: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current, valid, standardized trips (the silver trip table).

    With ``columns``, the result has only trip_id, trip_status and these, and
    only they and what validation needs are read and shuffled.
    """
    wanted = SILVER_COLUMNS if columns is None else ["trip_id", "trip_status", *columns]
    needed = [c for c in TRIP_COLUMNS if c in {*wanted, *CHECKED_COLUMNS}]
    checked = with_reasons(current_trips(trips.select(*needed)), zones).filter(F.size("reasons") == 0)
    return standardize(checked, [c for c in SILVER_COLUMNS if c in wanted])


def quarantined_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Current trips that break at least one rule, with all broken rule codes."""
    checked = with_reasons(current_trips(trips), zones)
    return (checked.filter(F.size("reasons") > 0)
            .select("trip_id", "updated_at", "reasons", "source_file"))


def write_silver_and_quarantine(current_checked: DataFrame, out_dir: str) -> DataFrame:
    """Write silver and quarantine in one pass over the checked current trips.

    Rows are routed by a ``table`` partition column, so the input is read
    once; rerunning over the same input overwrites with the same table.
    Returns the written rows of both parts, either of which may be empty.
    """
    routed = (current_checked
              .withColumn("payment_type_std", standard_payment_type(F.col("payment_type")))
              .withColumn("table", F.when(F.size("reasons") == 0, F.lit("silver"))
                          .otherwise(F.lit("quarantine"))))
    routed.write.mode("overwrite").partitionBy("table").parquet(out_dir)
    return current_checked.sparkSession.read.schema(routed.schema).parquet(out_dir)


def trips_silver_build(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the silver and quarantine trip tables; return silver."""
    t = Tables(spark, base)
    checked = with_reasons(current_trips(t.trips), t.zones)
    written = write_silver_and_quarantine(checked, run_dir(spark, "trips_silver"))
    return (written.filter("table = 'silver'")
            .withColumn("payment_type", F.col("payment_type_std")).select(*SILVER_COLUMNS))


def trips_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine table of current trips failing validation; return it."""
    t = Tables(spark, base)
    checked = with_reasons(current_trips(t.trips), t.zones)
    written = write_silver_and_quarantine(checked, run_dir(spark, "trips_silver"))
    return (written.filter("table = 'quarantine'")
            .select("trip_id", "updated_at", "reasons", "source_file"))


def silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver trips computed from the landed tables (no write), for downstream jobs."""
    t = Tables(spark, base)
    return silver_trips(t.trips, t.zones)


def current(spark: SparkSession, base: str) -> DataFrame:
    """Current trip versions computed from the landed trips table."""
    return current_trips(Tables(spark, base).trips)


# Reference SQL: the silver trip table over the landed trips and zones tables.
SILVER_TRIPS_SQL = """
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1
)
SELECT trip_id, updated_at, driver_id, rider_id, pickup_ts, dropoff_ts, pickup_zone, dropoff_zone,
       passenger_count, distance_km, fare_amount, tip_amount, tolls_amount, congestion_fee,
       CASE WHEN lower(trim(payment_type)) IN ('card', 'cash', 'wallet')
            THEN lower(trim(payment_type)) ELSE 'unknown' END AS payment_type,
       trip_status
FROM cur
WHERE pickup_ts IS NOT NULL
  AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
  AND distance_km >= 0 AND distance_km <= 500
  AND fare_amount >= 0
  AND pickup_zone IN (SELECT zone_id FROM zones)
  AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))
"""

# Reference SQL: current trips failing validation with the codes of all broken rules.
QUARANTINED_TRIPS_SQL = """
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1
), r AS (
  SELECT trip_id, updated_at, source_file,
    list_filter([
      CASE WHEN pickup_ts IS NULL THEN 'missing_pickup' END,
      CASE WHEN trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts)
           THEN 'bad_times' END,
      CASE WHEN distance_km < 0 OR distance_km > 500 THEN 'bad_distance' END,
      CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
      CASE WHEN pickup_zone NOT IN (SELECT zone_id FROM zones)
             OR (dropoff_zone IS NOT NULL AND dropoff_zone NOT IN (SELECT zone_id FROM zones))
           THEN 'unknown_zone' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM cur
)
SELECT trip_id, updated_at, reasons, source_file FROM r WHERE len(reasons) > 0
"""
