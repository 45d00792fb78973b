"""Driver dimension: change-feed merge, type-2 history, ratings, activity.

The driver registry is a snapshot taken at the start of the service period;
afterwards a change feed delivers inserts, updates and deletes, some twice
and some days late.  Changes are ordered by ``changed_at`` and then by
``change_id``, never by arrival, so a late change lands in its right place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.temporal import overlapping_pairs
from ridelake.operators.versions import latest_by
from ridelake.plans.silver import SILVER_TRIPS_SQL, current_trips, silver_trips
from ridelake.plans.trip_reports import EARNING_COLUMNS, completed, driver_daily_frame
from ridelake.session import run_dir
from ridelake.sources.tables import Tables

SNAPSHOT_AT = "2026-01-01 00:00:00"
ATTRIBUTES = ["vehicle_type", "home_zone", "rating", "status"]
IDENTITY = ["license_no", "full_name", "email", "phone", "joined_at"]
DRIVER_COLUMNS = ["driver_id", "license_no", "full_name", "email", "phone", "home_zone",
                  "vehicle_type", "joined_at", "rating", "status", "last_change_at"]


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per change_id: redelivered changes are copies."""
    return updates.dropDuplicates(["change_id"])


def merge_driver_changes(drivers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each driver's latest change (by changed_at, change_id) to the snapshot.

    Upserts and deletes resolve in one full outer join: a driver whose last
    change is a delete drops out, a changed driver takes the four attributes
    of the change, and an unchanged driver keeps its snapshot row.
    """
    last = latest_by(distinct_changes(updates), ["driver_id"], ["changed_at", "change_id"])
    ch = last.select("driver_id", "op", F.col("changed_at").alias("last_change_at"),
                     *[F.col(c).alias(f"ch_{c}") for c in ATTRIBUTES])
    merged = drivers.join(ch, "driver_id", "full_outer")
    has_change = F.col("op").isNotNull()
    out = merged.filter(~has_change | (F.col("op") != "D")).select(
        "driver_id", *IDENTITY,
        *[F.when(has_change, F.col(f"ch_{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES],
        "last_change_at")
    return out.select(*DRIVER_COLUMNS)


def drivers_cdc_merge(spark: SparkSession, base: str) -> DataFrame:
    """Write the current driver table (snapshot plus change feed); return it."""
    t = Tables(spark, base)
    current = merge_driver_changes(t.drivers, t.driver_updates)
    path = run_dir(spark, "drivers_current")
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _driver_events(drivers: DataFrame, updates: DataFrame) -> DataFrame:
    """Snapshot rows (kind 0) and distinct changes (kind 1) in one event stream."""
    snap = drivers.select("driver_id", F.lit(SNAPSHOT_AT).cast("timestamp").alias("ts"),
                          F.lit(0).alias("kind"), F.lit(None).cast("long").alias("change_id"),
                          F.lit("S").alias("op"), *ATTRIBUTES)
    changes = distinct_changes(updates).select(
        "driver_id", F.col("changed_at").alias("ts"), F.lit(1).alias("kind"), "change_id", "op",
        *ATTRIBUTES)
    return snap.unionByName(changes)


def driver_history_frame(drivers: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-2 history: one row per attribute version with its validity interval."""
    events = _driver_events(drivers, updates)
    order = Window.partitionBy("driver_id").orderBy("ts", "kind", "change_id")
    prev_op = F.lag("op").over(order)
    same_as_prev = F.lit(True)
    for c in ATTRIBUTES:
        same_as_prev = same_as_prev & F.lag(c).over(order).eqNullSafe(F.col(c))
    starts = (F.col("op") != "D") & (prev_op.isNull() | (prev_op == "D") | ~same_as_prev)
    boundaries = (events.withColumn("starts", starts)
                  .filter(F.col("starts") | (F.col("op") == "D")))
    valid_to = F.lead("ts").over(Window.partitionBy("driver_id").orderBy("ts", "kind",
                                                                         "change_id"))
    history = (boundaries.withColumn("valid_to", valid_to)
               .filter(F.col("starts"))
               .select("driver_id", *ATTRIBUTES, F.col("ts").alias("valid_from"), "valid_to"))
    return history.withColumn("is_current", F.col("valid_to").isNull())


def drivers_scd2_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the driver history table with validity intervals; return it."""
    t = Tables(spark, base)
    history = driver_history_frame(t.drivers, t.driver_updates)
    path = run_dir(spark, "drivers_history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def driver_rating_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each change that sets a driver's rating to a new value, with the previous one."""
    t = Tables(spark, base)
    events = _driver_events(t.drivers, t.driver_updates).filter(F.col("op") != "D")
    before = (Window.partitionBy("driver_id").orderBy("ts", "kind", "change_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = events.withColumn("old_rating", F.last("rating", ignorenulls=True).over(before))
    changed = (rows.filter((F.col("kind") == 1) & F.col("rating").isNotNull())
               .filter(F.col("old_rating").isNull() | (F.col("rating") != F.col("old_rating"))))
    return changed.select("driver_id", "change_id", F.col("ts").alias("changed_at"),
                          "old_rating", F.col("rating").alias("new_rating"),
                          (F.col("rating") - F.col("old_rating")).alias("rating_diff"))


def drivers_without_trips(spark: SparkSession, base: str) -> DataFrame:
    """Registered drivers with no completed current trip in the whole period."""
    t = Tables(spark, base)
    drove = (completed(current_trips(t.trips.select("trip_id", "updated_at", "driver_id",
                                                    "trip_status")))
             .filter(F.col("driver_id").isNotNull()).select("driver_id"))
    return t.drivers.join(drove, "driver_id", "left_anti").select("driver_id", "license_no",
                                                                  "status")


def inactive_driver_alerts(spark: SparkSession, base: str, idle_days: int = 14) -> DataFrame:
    """Active current drivers without a completed trip in the last ``idle_days`` of data."""
    t = Tables(spark, base)
    trips = t.trips
    # One scalar: the end of the data, taken as the largest pickup time of any row.
    end_micros = trips.agg(F.max(F.unix_micros("pickup_ts"))).first()[0]
    end_ts = F.timestamp_micros(F.lit(end_micros))
    cutoff = end_ts - F.expr(f"INTERVAL {idle_days} DAYS")
    last_trip = (completed(current_trips(trips.select("trip_id", "updated_at", "driver_id",
                                                      "trip_status", "pickup_ts")))
                 .filter(F.col("driver_id").isNotNull())
                 .groupBy("driver_id").agg(F.max("pickup_ts").alias("last_trip_ts")))
    active = (merge_driver_changes(t.drivers, t.driver_updates)
              .filter(F.lower(F.trim("status")) == "active").select("driver_id"))
    idle = F.floor((F.unix_micros(end_ts) - F.unix_micros("last_trip_ts")) / 86_400_000_000.0)
    return (active.join(last_trip, "driver_id", "left")
            .filter(F.col("last_trip_ts").isNull() | (F.col("last_trip_ts") < cutoff))
            .select("driver_id", "last_trip_ts", idle.cast("int").alias("days_idle")))


def driver_trip_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of completed trips that one driver can't both have driven, as they overlap in time."""
    t = Tables(spark, base)
    done = completed(silver_trips(t.trips, t.zones, ["driver_id", "pickup_ts", "dropoff_ts"]))
    minutes = (F.unix_micros("overlap_end") - F.unix_micros("overlap_start")) / 60e6
    return (overlapping_pairs(done, "driver_id", "trip_id", "pickup_ts", "dropoff_ts")
            .select("driver_id", F.col("a").alias("trip_a"), F.col("b").alias("trip_b"), "overlap_start",
                    "overlap_end", minutes.alias("overlap_min")))


def driver_monthly_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank drivers by monthly gross within their home borough, ties shared.

    Amounts are in cents, so the monthly gross is rounded to cents before
    ranking: equal earnings then tie exactly, whatever the summation order.
    The ranking window is partitioned by (home_borough, month): its groups
    grow with the number of drivers, a dimension, not with trips.
    """
    t = Tables(spark, base)
    monthly = (driver_daily_frame(silver_trips(t.trips, t.zones, EARNING_COLUMNS))
               .groupBy("driver_id", F.trunc("work_date", "month").alias("month"))
               .agg(F.round(F.sum("gross"), 2).alias("gross")))
    zones = (t.zones.select(F.col("zone_id").alias("home_zone"),
                                              F.col("borough")))
    homes = (merge_driver_changes(t.drivers, t.driver_updates)
             .select("driver_id", "home_zone").join(zones, "home_zone", "left")
             .select("driver_id", "borough"))
    rows = (monthly.join(homes, "driver_id", "left")
            .withColumn("home_borough", F.coalesce("borough", F.lit("unassigned"))))
    w = Window.partitionBy("home_borough", "month").orderBy(F.col("gross").desc())
    return rows.select("driver_id", "month", "home_borough", "gross",
                       F.rank().over(w).cast("int").alias("rank"),
                       F.dense_rank().over(w).cast("int").alias("dense_rank"),
                       F.percent_rank().over(w).alias("pct"))


def driver_running_earnings(spark: SparkSession, base: str) -> DataFrame:
    """Per completed trip: the driver's running total, trailing 7 days and gap since last trip."""
    t = Tables(spark, base)
    columns = ["driver_id", "pickup_ts", "fare_amount", "tip_amount", "tolls_amount"]
    done = (completed(silver_trips(t.trips, t.zones, columns))
            .filter(F.col("driver_id").isNotNull())
            .withColumn("earning", F.col("fare_amount") + F.coalesce("tip_amount", F.lit(0.0))
                        + F.col("tolls_amount"))
            .withColumn("pickup_us", F.unix_micros("pickup_ts")))
    by_driver = Window.partitionBy("driver_id")
    ordered = by_driver.orderBy("pickup_ts", "trip_id")
    week_us = 7 * 86_400_000_000
    trailing = by_driver.orderBy("pickup_us").rangeBetween(-(week_us - 1), 0)
    return done.select(
        "driver_id", "trip_id", "pickup_ts", "earning",
        F.sum("earning").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_total"),
        F.sum("earning").over(trailing).alias("last_7d"),
        ((F.col("pickup_us") - F.lag("pickup_us").over(ordered)) / 6e7).alias("gap_min"))


# Reference SQL for the driver jobs.
DRIVERS_CDC_MERGE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM driver_updates),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY driver_id
                                                     ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(d.driver_id, l.driver_id) AS driver_id, d.license_no, d.full_name, d.email,
       d.phone,
       CASE WHEN l.op IS NULL THEN d.home_zone ELSE l.home_zone END AS home_zone,
       CASE WHEN l.op IS NULL THEN d.vehicle_type ELSE l.vehicle_type END AS vehicle_type,
       d.joined_at,
       CASE WHEN l.op IS NULL THEN d.rating ELSE l.rating END AS rating,
       CASE WHEN l.op IS NULL THEN d.status ELSE l.status END AS status,
       l.changed_at AS last_change_at
FROM drivers d FULL OUTER JOIN last l ON d.driver_id = l.driver_id
WHERE l.op IS NULL OR l.op <> 'D'
"""

DRIVER_RATING_CHANGES_SQL = """
WITH ev AS (
  SELECT driver_id, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ts, 0 AS kind,
         CAST(NULL AS BIGINT) AS change_id, rating FROM drivers
  UNION ALL
  SELECT DISTINCT driver_id, changed_at, 1, change_id, rating FROM driver_updates
  WHERE op IN ('I', 'U')),
r AS (SELECT *, last_value(rating IGNORE NULLS) OVER (
        PARTITION BY driver_id ORDER BY ts, kind, change_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_rating FROM ev)
SELECT driver_id, change_id, ts AS changed_at, old_rating, rating AS new_rating,
       rating - old_rating AS rating_diff
FROM r WHERE kind = 1 AND rating IS NOT NULL AND (old_rating IS NULL OR rating <> old_rating)
"""

DRIVERS_WITHOUT_TRIPS_SQL = """
WITH cur AS (SELECT * FROM trips
             QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
SELECT driver_id, license_no, status FROM drivers d
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.trip_status = 'completed'
                  AND cur.driver_id = d.driver_id)
"""

DRIVERS_SCD2_HISTORY_SQL = """
WITH ev AS (
  SELECT driver_id, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ts, 0 AS kind,
         CAST(NULL AS BIGINT) AS change_id, 'S' AS op, vehicle_type, home_zone, rating, status
  FROM drivers
  UNION ALL
  SELECT DISTINCT driver_id, changed_at, 1, change_id, op, vehicle_type, home_zone, rating, status
  FROM driver_updates),
f AS (
  SELECT *, op <> 'D' AND (
           lag(op) OVER w IS NULL OR lag(op) OVER w = 'D'
           OR lag(vehicle_type) OVER w IS DISTINCT FROM vehicle_type
           OR lag(home_zone) OVER w IS DISTINCT FROM home_zone
           OR lag(rating) OVER w IS DISTINCT FROM rating
           OR lag(status) OVER w IS DISTINCT FROM status) AS starts
  FROM ev WINDOW w AS (PARTITION BY driver_id ORDER BY ts, kind, change_id)),
b AS (SELECT *, lead(ts) OVER (PARTITION BY driver_id ORDER BY ts, kind, change_id) AS valid_to
      FROM f WHERE starts OR op = 'D')
SELECT driver_id, vehicle_type, home_zone, rating, status, ts AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM b WHERE starts
"""

INACTIVE_DRIVER_ALERTS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM driver_updates),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY driver_id
                                                     ORDER BY changed_at DESC, change_id DESC) = 1),
cur_drivers AS (
  SELECT coalesce(d.driver_id, l.driver_id) AS driver_id,
         CASE WHEN l.op IS NULL THEN d.status ELSE l.status END AS status
  FROM drivers d FULL OUTER JOIN last l ON d.driver_id = l.driver_id
  WHERE l.op IS NULL OR l.op <> 'D'),
cur AS (SELECT * FROM trips
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1),
lt AS (SELECT driver_id, max(pickup_ts) AS last_trip_ts FROM cur
       WHERE trip_status = 'completed' AND driver_id IS NOT NULL GROUP BY 1),
e AS (SELECT max(pickup_ts) AS end_ts FROM trips)
SELECT c.driver_id, lt.last_trip_ts,
       CAST(floor((epoch_us(e.end_ts) - epoch_us(lt.last_trip_ts)) / 86400000000.0) AS INTEGER)
         AS days_idle
FROM cur_drivers c LEFT JOIN lt USING (driver_id), e
WHERE lower(trim(c.status)) = 'active'
  AND (lt.last_trip_ts IS NULL OR lt.last_trip_ts < e.end_ts - INTERVAL 14 DAY)
"""

DRIVER_RUNNING_EARNINGS_SQL = """
WITH cur AS (SELECT * FROM trips
             QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1),
s AS (SELECT * FROM cur
      WHERE pickup_ts IS NOT NULL
        AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
        AND distance_km >= 0 AND distance_km <= 500 AND fare_amount >= 0
        AND pickup_zone IN (SELECT zone_id FROM zones)
        AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))
        AND trip_status = 'completed' AND driver_id IS NOT NULL),
e AS (SELECT driver_id, trip_id, pickup_ts, epoch_us(pickup_ts) AS us,
             fare_amount + coalesce(tip_amount, 0) + tolls_amount AS earning FROM s)
SELECT driver_id, trip_id, pickup_ts, earning,
       sum(earning) OVER (PARTITION BY driver_id ORDER BY pickup_ts, trip_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       sum(earning) OVER (PARTITION BY driver_id ORDER BY us
                          RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS last_7d,
       (us - lag(us) OVER (PARTITION BY driver_id ORDER BY pickup_ts, trip_id)) / 6e7 AS gap_min
FROM e
"""

DRIVER_MONTHLY_RANK_SQL = """
WITH cur AS (SELECT * FROM trips
             QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1),
s AS (SELECT * FROM cur
      WHERE pickup_ts IS NOT NULL
        AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
        AND distance_km >= 0 AND distance_km <= 500 AND fare_amount >= 0
        AND pickup_zone IN (SELECT zone_id FROM zones)
        AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))
        AND trip_status = 'completed' AND driver_id IS NOT NULL),
m AS (SELECT driver_id, CAST(date_trunc('month', pickup_ts) AS DATE) AS month,
             round(sum(fare_amount + coalesce(tip_amount, 0) + tolls_amount), 2) AS gross
      FROM s GROUP BY 1, 2),
ch AS (SELECT DISTINCT * FROM driver_updates),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY driver_id
                                                     ORDER BY changed_at DESC, change_id DESC) = 1),
cd AS (SELECT coalesce(d.driver_id, l.driver_id) AS driver_id,
              CASE WHEN l.op IS NULL THEN d.home_zone ELSE l.home_zone END AS home_zone
       FROM drivers d FULL OUTER JOIN last l ON d.driver_id = l.driver_id
       WHERE l.op IS NULL OR l.op <> 'D'),
h AS (SELECT cd.driver_id, z.borough FROM cd LEFT JOIN zones z ON z.zone_id = cd.home_zone),
r AS (SELECT m.*, coalesce(h.borough, 'unassigned') AS home_borough
      FROM m LEFT JOIN h USING (driver_id))
SELECT driver_id, month, home_borough, gross,
       CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
       percent_rank() OVER w AS pct
FROM r WINDOW w AS (PARTITION BY home_borough, month ORDER BY gross DESC)
"""


# Reference SQL: every pair of a driver's completed silver trips, compared directly.
DRIVER_TRIP_OVERLAPS_SQL = f"""
WITH silver AS ({SILVER_TRIPS_SQL}),
done AS (SELECT * FROM silver WHERE trip_status = 'completed' AND dropoff_ts > pickup_ts)
SELECT a.driver_id, a.trip_id AS trip_a, b.trip_id AS trip_b,
       greatest(a.pickup_ts, b.pickup_ts) AS overlap_start, least(a.dropoff_ts, b.dropoff_ts) AS overlap_end,
       (epoch_us(least(a.dropoff_ts, b.dropoff_ts)) - epoch_us(greatest(a.pickup_ts, b.pickup_ts))) / 60e6
         AS overlap_min
FROM done a JOIN done b ON a.driver_id = b.driver_id AND a.trip_id < b.trip_id
 AND a.pickup_ts < b.dropoff_ts AND b.pickup_ts < a.dropoff_ts
"""
