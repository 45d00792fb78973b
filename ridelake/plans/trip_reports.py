"""Reports over current and silver trips: zones, routes, hours, payments.

Every report here is a declarative DataFrame plan: filters and projections
reach the parquet scan, dimension joins to ``zones`` broadcast behind a size
check, and aggregations combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.quantiles import exact_quantiles
from ridelake.plans.silver import current_trips, silver_trips, standard_payment_type
from ridelake.session import checkpointed, run_dir
from ridelake.sources.tables import Tables

MICROS_PER_MINUTE = 60_000_000


def minutes_between(start, end):
    """(end - start) in minutes with fractions, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_MINUTE))


def completed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("trip_status") == "completed")


def _zones(t: Tables) -> DataFrame:
    return t.zones


def trips_with_zones(spark: SparkSession, base: str) -> DataFrame:
    """Current trips with pickup and dropoff zone names; unknown zones stay as nulls."""
    t = Tables(spark, base)
    cur = current_trips(t.trips.select("trip_id", "updated_at", "pickup_zone", "dropoff_zone"))
    zones = _zones(t)
    pz = zones.select(F.col("zone_id").alias("_pz"), F.col("borough").alias("pickup_borough"),
                      F.col("zone_name").alias("pickup_zone_name"))
    dz = zones.select(F.col("zone_id").alias("_dz"), F.col("borough").alias("dropoff_borough"),
                      F.col("zone_name").alias("dropoff_zone_name"))
    return (cur.join(pz, cur["pickup_zone"] == pz["_pz"], "left")
            .join(dz, cur["dropoff_zone"] == dz["_dz"], "left")
            .select("trip_id", "pickup_zone", "pickup_borough", "pickup_zone_name",
                    "dropoff_zone", "dropoff_borough", "dropoff_zone_name"))


def zone_daily_frame(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily trip volume and takings per pickup zone from silver trips."""
    done = completed(silver).withColumn("trip_date", F.to_date("pickup_ts"))
    agg = (done.groupBy("trip_date", "pickup_zone")
           .agg(F.count(F.lit(1)).alias("n_trips"),
                F.sum("fare_amount").alias("total_fare"),
                F.sum(F.coalesce("tip_amount", F.lit(0.0))).alias("total_tips"),
                F.sum("distance_km").alias("total_distance_km")))
    names = (zones.select(F.col("zone_id").alias("pickup_zone"), "borough",
                                            "zone_name"))
    return (agg.join(names, "pickup_zone")
            .select("trip_date", "pickup_zone", "borough", "zone_name", "n_trips", "total_fare",
                    "total_tips", "total_distance_km",
                    (F.col("total_fare") / F.col("n_trips")).alias("avg_fare")))


def zone_daily_gold(spark: SparkSession, base: str) -> DataFrame:
    """Write the gold table of daily zone takings, partitioned by trip_date; return it."""
    t = Tables(spark, base)
    columns = ["pickup_ts", "pickup_zone", "fare_amount", "tip_amount", "distance_km"]
    gold = zone_daily_frame(silver_trips(t.trips, t.zones, columns), t.zones)
    path = run_dir(spark, "zone_daily_gold")
    gold.write.mode("overwrite").partitionBy("trip_date").parquet(path)
    return spark.read.parquet(path).select(*gold.columns)


# What a driver's daily earnings are worked out from.
EARNING_COLUMNS = ["driver_id", "pickup_ts", "dropoff_ts", "fare_amount", "tip_amount", "tolls_amount"]


def driver_daily_frame(silver: DataFrame) -> DataFrame:
    done = completed(silver).filter(F.col("driver_id").isNotNull())
    agg = (done.groupBy("driver_id", F.to_date("pickup_ts").alias("work_date"))
           .agg(F.count(F.lit(1)).alias("n_trips"),
                F.sum("fare_amount").alias("fares"),
                F.sum(F.coalesce("tip_amount", F.lit(0.0))).alias("tips"),
                F.sum("tolls_amount").alias("tolls"),
                F.sum(minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")) / 60.0)
                .alias("hours_on_trip"),
                F.min("pickup_ts").alias("first_pickup"),
                F.max("dropoff_ts").alias("last_dropoff")))
    return agg.select("driver_id", "work_date", "n_trips", "fares", "tips", "tolls",
                      (F.col("fares") + F.col("tips") + F.col("tolls")).alias("gross"),
                      "hours_on_trip", "first_pickup", "last_dropoff")


def driver_daily_earnings(spark: SparkSession, base: str) -> DataFrame:
    """Daily payout statement per driver from completed silver trips."""
    t = Tables(spark, base)
    return driver_daily_frame(silver_trips(t.trips, t.zones, EARNING_COLUMNS))


def revenue_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by borough, zone and payment type with subtotals and a grand total."""
    t = Tables(spark, base)
    columns = ["pickup_zone", "payment_type", "fare_amount", "tip_amount", "tolls_amount"]
    done = completed(silver_trips(t.trips, t.zones, columns))
    zones = _zones(t).select(F.col("zone_id").alias("pickup_zone"), "borough")
    rows = done.join(zones, "pickup_zone").withColumn(
        "earning", F.col("fare_amount") + F.coalesce("tip_amount", F.lit(0.0))
        + F.col("tolls_amount"))
    sets = [["borough", "pickup_zone", "payment_type"], ["borough", "pickup_zone"],
            ["borough"], ["payment_type"], []]
    grouped = rows.groupingSets(sets, "borough", "pickup_zone", "payment_type").agg(
        (F.grouping("borough") + F.grouping("pickup_zone") + F.grouping("payment_type"))
        .cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("earning").alias("revenue"))
    return grouped.select("borough", "pickup_zone", "payment_type", "grouping_level",
                          "n_trips", "revenue")


def payment_type_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Weekly completed trips per borough with one column per payment type."""
    t = Tables(spark, base)
    columns = ["pickup_zone", "pickup_ts", "payment_type"]
    done = completed(silver_trips(t.trips, t.zones, columns))
    zones = _zones(t).select(F.col("zone_id").alias("pickup_zone"), "borough")
    rows = (done.join(zones, "pickup_zone")
            .withColumn("week", F.to_date(F.date_trunc("week", "pickup_ts"))))
    types = ["card", "cash", "wallet", "unknown"]
    pivoted = rows.groupBy("borough", "week").pivot("payment_type", types).count().fillna(0, types)
    total = sum((F.col(c) for c in types[1:]), F.col(types[0]))
    return pivoted.select("borough", "week", *[F.col(c).cast("long").alias(c) for c in types],
                          total.cast("long").alias("total"))


def zone_hour_stats(spark: SparkSession, base: str) -> DataFrame:
    """Hour-of-day demand profile per pickup zone over current trips."""
    trips = Tables(spark, base).trips.select("trip_id", "updated_at", "trip_status", "pickup_ts", "pickup_zone",
                                             "fare_amount", "rider_id", "driver_id")
    cur = current_trips(trips).filter(F.col("pickup_ts").isNotNull())
    return (cur.groupBy("pickup_zone", F.hour("pickup_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count(F.when(F.col("trip_status") == "completed", 1)).alias("n_completed"),
                 F.sum("fare_amount").alias("fare_sum"),
                 F.avg("fare_amount").alias("fare_avg"),
                 F.min("fare_amount").alias("fare_min"),
                 F.max("fare_amount").alias("fare_max"),
                 F.countDistinct("rider_id").alias("distinct_riders"),
                 F.countDistinct("driver_id").alias("distinct_drivers")))


def top_routes(spark: SparkSession, base: str, top_all: int = 10,
               top_borough: int = 3) -> DataFrame:
    """The busiest zone-to-zone routes overall and per pickup borough."""
    t = Tables(spark, base)
    cur = completed(current_trips(t.trips.select("trip_id", "updated_at", "trip_status",
                                                 "pickup_zone", "dropoff_zone")))
    zones = _zones(t)
    pz = zones.select(F.col("zone_id").alias("pickup_zone"), F.col("borough").alias("scope"))
    dz = zones.select(F.col("zone_id").alias("dropoff_zone"))
    routes = (cur.join(pz, "pickup_zone").join(dz, "dropoff_zone")
              .groupBy("scope", "pickup_zone", "dropoff_zone")
              .agg(F.count(F.lit(1)).alias("n_trips")))
    order = [F.col("n_trips").desc(), F.col("pickup_zone"), F.col("dropoff_zone")]
    overall = (routes.orderBy(*order).limit(top_all)
               .withColumn("scope", F.lit("all"))
               .withColumn("position", F.row_number().over(Window.orderBy(*order))))
    per_borough = (routes
                   .withColumn("position",
                               F.row_number().over(Window.partitionBy("scope").orderBy(*order)))
                   .filter(F.col("position") <= top_borough))
    cols = ["scope", "position", "pickup_zone", "dropoff_zone", "n_trips"]
    return (overall.select(*cols).unionByName(per_borough.select(*cols))
            .withColumn("position", F.col("position").cast("int")))


def tip_rate_stats(spark: SparkSession, base: str) -> DataFrame:
    """Tip rate per standardized payment type, with safe division and a log-scale mean."""
    cur = completed(current_trips(Tables(spark, base).trips.select(
        "trip_id", "updated_at", "trip_status", "payment_type", "fare_amount", "tip_amount")))
    rate = F.when(F.col("tip_amount").isNotNull() & (F.col("fare_amount") > 0),
                  F.col("tip_amount") / F.col("fare_amount"))
    rows = cur.select(standard_payment_type(F.col("payment_type")).alias("ptype"),
                      rate.alias("rate"), "fare_amount")
    agg = rows.groupBy("ptype").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("rate").alias("n_rated"),
        F.avg("rate").alias("mean_rate"),
        F.exp(F.avg(F.when(F.col("fare_amount") > 0, F.ln("fare_amount")))).alias("geo_mean_fare"))
    return agg.select("ptype", "n_trips", "n_rated", "mean_rate",
                      F.round(F.col("mean_rate") * 100, 2).alias("mean_rate_pct"),
                      "geo_mean_fare")


def trip_derived_measures(spark: SparkSession, base: str) -> DataFrame:
    """Duration, speed and fare per km of plausible current completed trips."""
    cur = completed(current_trips(Tables(spark, base).trips.select(
        "trip_id", "updated_at", "trip_status", "pickup_ts", "dropoff_ts", "distance_km", "payment_type",
        "fare_amount", "tip_amount", "passenger_count")))
    duration = minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    ptype = F.lower(F.trim("payment_type"))
    kept = (cur.withColumn("duration_min", duration)
            .filter(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
            .filter((F.col("duration_min") >= 1) & (F.col("duration_min") <= 300))
            .filter((F.col("distance_km") > 0) & (F.col("distance_km") <= 500))
            .filter(ptype.isin("card", "wallet") | F.col("payment_type").isNull()))
    return kept.select(
        "trip_id", "duration_min",
        (F.col("distance_km") / (F.col("duration_min") / 60.0)).alias("speed_kmh"),
        (F.col("fare_amount") / F.col("distance_km")).alias("fare_per_km"),
        F.col("tip_amount").isNotNull().alias("tip_known"),
        F.coalesce("passenger_count", F.lit(1)).alias("passengers"))


def trips_scan_window(spark: SparkSession, base: str, zone: int = 77,
                      start: str = "2026-02-02 00:00:00",
                      end: str = "2026-02-09 00:00:00") -> DataFrame:
    """Raw trip rows for one pickup zone and time window; filters reach the scan."""
    trips = Tables(spark, base).trips
    return (trips
            .filter((F.col("pickup_zone") == zone)
                    & (F.col("pickup_ts") >= F.lit(start).cast("timestamp"))
                    & (F.col("pickup_ts") < F.lit(end).cast("timestamp")))
            .select("trip_id", "updated_at", "pickup_ts", "fare_amount"))


def zone_median_fare(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and 90th percentile of fare, and median trip minutes, per pickup zone.

    Quantiles are exact (linear interpolation at p * (n - 1)) and computed
    from ranks of distinct values, so a hot zone is never held in one task.
    """
    t = Tables(spark, base)
    columns = ["pickup_zone", "fare_amount", "pickup_ts", "dropoff_ts"]
    done = completed(silver_trips(t.trips, t.zones, columns))
    rows = checkpointed(done.select("pickup_zone", "fare_amount",
                                    minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))
                                    .alias("minutes")))
    fares = exact_quantiles(rows, ["pickup_zone"], "fare_amount", [0.5, 0.9])
    minutes = exact_quantiles(rows, ["pickup_zone"], "minutes", [0.5])
    return (fares.join(minutes.select("pickup_zone", F.col("q0").alias("median_minutes")),
                       "pickup_zone", "left")
            .select("pickup_zone", F.col("n").alias("n_trips"),
                    F.col("q0").alias("median_fare"), F.col("q1").alias("p90_fare"),
                    "median_minutes"))


def trip_calendar_parts(spark: SparkSession, base: str,
                        time_zone: str = "Europe/Brussels") -> DataFrame:
    """Local-time calendar attributes of each current trip's pickup."""
    cur = current_trips(Tables(spark, base).trips.select("trip_id", "updated_at", "pickup_ts"))
    local = F.from_utc_timestamp(F.col("pickup_ts"), time_zone)
    rows = (cur.filter(F.col("pickup_ts").isNotNull())
            .withColumn("local_ts", local)
            .withColumn("local_date", F.to_date("local_ts"))
            .withColumn("weekday", (F.weekday("local_date") + 1).cast("int")))
    return rows.select(
        "trip_id", "local_date",
        F.weekofyear("local_date").cast("int").alias("iso_week"),
        "weekday",
        F.hour("local_ts").cast("int").alias("local_hour"),
        F.date_sub("local_date", F.col("weekday") - 1).alias("week_start"),
        F.last_day("local_date").alias("month_end"),
        F.datediff(F.last_day("local_date"), F.col("local_date")).cast("int")
        .alias("days_to_month_end"),
        (F.col("weekday") >= 6).alias("is_weekend"))


def trip_hour_split(spark: SparkSession, base: str) -> DataFrame:
    """One row per clock hour a completed trip overlaps, minutes and fare pro rata."""
    t = Tables(spark, base)
    columns = ["pickup_ts", "dropoff_ts", "fare_amount"]
    done = (completed(silver_trips(t.trips, t.zones, columns))
            .filter(F.col("dropoff_ts") > F.col("pickup_ts"))
            .select("trip_id", "pickup_ts", "dropoff_ts", "fare_amount"))
    hours = F.sequence(F.date_trunc("hour", "pickup_ts"), F.date_trunc("hour", "dropoff_ts"),
                       F.expr("INTERVAL 1 HOUR"))
    split = done.select("*", F.explode(hours).alias("hour_start"))
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    overlap = minutes_between(F.greatest("pickup_ts", "hour_start"),
                              F.least(F.col("dropoff_ts"), hour_end))
    total = minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    return (split.withColumn("minutes", overlap)
            .filter(F.col("minutes") > 0)
            .select("trip_id", "hour_start", "minutes",
                    (F.col("fare_amount") * F.col("minutes") / total).alias("fare_share")))


def hourly_counts(current: DataFrame) -> DataFrame:
    """Completed current trips per pickup zone and UTC hour."""
    return (completed(current).filter(F.col("pickup_ts").isNotNull())
            .groupBy("pickup_zone", F.date_trunc("hour", "pickup_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def zone_hour_grid(zones: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Every (zone_id, hour_start) of the span, generated per zone (no join)."""
    hours = F.sequence(F.lit(first_hour).cast("timestamp"), F.lit(last_hour).cast("timestamp"),
                       F.expr("INTERVAL 1 HOUR"))
    return zones.select("zone_id", F.explode(hours).alias("hour_start"))


def zone_hourly_series_frame(current: DataFrame, zones: DataFrame,
                             first_hour: str = "2026-01-01 00:00:00",
                             last_hour: str = "2026-03-31 23:00:00") -> DataFrame:
    grid = zone_hour_grid(zones.select("zone_id").distinct(), first_hour, last_hour)
    counts = hourly_counts(current).withColumnRenamed("pickup_zone", "zone_id")
    series = (grid.join(counts, ["zone_id", "hour_start"], "left")
              .withColumn("n_trips", F.coalesce("n_trips", F.lit(0)).cast("long")))
    trailing = Window.partitionBy("zone_id").orderBy("hour_start").rowsBetween(-23, 0)
    return series.select("zone_id", "hour_start", "n_trips",
                         F.avg("n_trips").over(trailing).alias("mean_24h"))


def zone_hourly_series(spark: SparkSession, base: str) -> DataFrame:
    """Complete hourly completed-trip counts per zone, zeros included, with a 24-hour mean."""
    t = Tables(spark, base)
    cur = current_trips(t.trips.select("trip_id", "updated_at", "trip_status", "pickup_ts",
                                       "pickup_zone"))
    return zone_hourly_series_frame(cur, t.zones)


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per publish date: how late trip records land, how many are new versions or copies."""
    trips = Tables(spark, base).trips
    delay_h = (F.unix_micros("published_at") - F.unix_micros("updated_at")) / 3.6e9
    earlier = (Window.partitionBy("trip_id").orderBy(F.unix_micros("published_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    # Copies share every column, hence their publish date: per date the
    # redelivered rows are the rows beyond the first of each distinct row.
    copies = (trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("k"))
              .groupBy(F.to_date("published_at").alias("publish_date"))
              .agg(F.sum(F.col("k") - 1).alias("n_redelivered")))
    rows = (trips.select("trip_id", "updated_at", "published_at")
            .withColumn("delay_h", delay_h)
            .withColumn("min_prev_updated", F.min("updated_at").over(earlier))
            .withColumn("is_version", F.col("min_prev_updated") < F.col("updated_at")))
    per_day = rows.groupBy(F.to_date("published_at").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay_h") > 1, 1)).alias("n_late_1h"),
        F.count(F.when(F.col("delay_h") > 24, 1)).alias("n_late_1d"),
        F.max("delay_h").alias("max_delay_h"),
        F.count(F.when(F.col("is_version"), 1)).alias("n_versions"))
    return (per_day.join(copies, "publish_date", "left")
            .select("publish_date", "n_rows", "n_late_1h", "n_late_1d", "max_delay_h",
                    "n_versions", F.coalesce("n_redelivered", F.lit(0)).cast("long")
                    .alias("n_redelivered")))


# Reference SQL for the reports above, over the landed tables.
CURRENT_TRIPS_CTE = """
cur AS (SELECT * FROM trips
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
"""

SILVER_CTE = """
cur AS (SELECT * FROM trips
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1),
silver AS (
  SELECT trip_id, updated_at, driver_id, rider_id, pickup_ts, dropoff_ts, pickup_zone,
         dropoff_zone, passenger_count, distance_km, fare_amount, tip_amount, tolls_amount,
         congestion_fee,
         CASE WHEN lower(trim(payment_type)) IN ('card', 'cash', 'wallet')
              THEN lower(trim(payment_type)) ELSE 'unknown' END AS payment_type,
         trip_status
  FROM cur
  WHERE pickup_ts IS NOT NULL
    AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
    AND distance_km >= 0 AND distance_km <= 500 AND fare_amount >= 0
    AND pickup_zone IN (SELECT zone_id FROM zones)
    AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones)))
"""

TRIPS_WITH_ZONES_SQL = "WITH " + CURRENT_TRIPS_CTE + """
SELECT trip_id, pickup_zone, p.borough AS pickup_borough, p.zone_name AS pickup_zone_name,
       dropoff_zone, d.borough AS dropoff_borough, d.zone_name AS dropoff_zone_name
FROM cur LEFT JOIN zones p ON p.zone_id = cur.pickup_zone
         LEFT JOIN zones d ON d.zone_id = cur.dropoff_zone
"""

ZONE_DAILY_GOLD_SQL = "WITH " + SILVER_CTE + """
SELECT CAST(pickup_ts AS DATE) AS trip_date, pickup_zone, z.borough, z.zone_name,
       count(*) AS n_trips, sum(fare_amount) AS total_fare,
       sum(coalesce(tip_amount, 0)) AS total_tips, sum(distance_km) AS total_distance_km,
       sum(fare_amount) / count(*) AS avg_fare
FROM silver JOIN zones z ON z.zone_id = silver.pickup_zone
WHERE trip_status = 'completed'
GROUP BY 1, 2, 3, 4
"""

DRIVER_DAILY_EARNINGS_SQL = "WITH " + SILVER_CTE + """
SELECT driver_id, CAST(pickup_ts AS DATE) AS work_date, count(*) AS n_trips,
       sum(fare_amount) AS fares, sum(coalesce(tip_amount, 0)) AS tips,
       sum(tolls_amount) AS tolls,
       sum(fare_amount) + sum(coalesce(tip_amount, 0)) + sum(tolls_amount) AS gross,
       sum(epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 3.6e9 AS hours_on_trip,
       min(pickup_ts) AS first_pickup, max(dropoff_ts) AS last_dropoff
FROM silver WHERE trip_status = 'completed' AND driver_id IS NOT NULL
GROUP BY 1, 2
"""

REVENUE_SUBTOTALS_SQL = "WITH " + SILVER_CTE + """
SELECT z.borough, pickup_zone, payment_type,
       CAST(grouping(z.borough) + grouping(pickup_zone) + grouping(payment_type) AS INTEGER)
         AS grouping_level,
       count(*) AS n_trips,
       sum(fare_amount + coalesce(tip_amount, 0) + tolls_amount) AS revenue
FROM silver JOIN zones z ON z.zone_id = silver.pickup_zone
WHERE trip_status = 'completed'
GROUP BY GROUPING SETS ((z.borough, pickup_zone, payment_type), (z.borough, pickup_zone),
                        (z.borough), (payment_type), ())
"""

PAYMENT_TYPE_PIVOT_SQL = "WITH " + SILVER_CTE + """
SELECT z.borough, CAST(date_trunc('week', pickup_ts) AS DATE) AS week,
       count(*) FILTER (WHERE payment_type = 'card') AS card,
       count(*) FILTER (WHERE payment_type = 'cash') AS cash,
       count(*) FILTER (WHERE payment_type = 'wallet') AS wallet,
       count(*) FILTER (WHERE payment_type = 'unknown') AS unknown,
       count(*) AS total
FROM silver JOIN zones z ON z.zone_id = silver.pickup_zone
WHERE trip_status = 'completed'
GROUP BY 1, 2
"""

ZONE_HOUR_STATS_SQL = "WITH " + CURRENT_TRIPS_CTE + """
SELECT pickup_zone, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS n_trips,
       count(*) FILTER (WHERE trip_status = 'completed') AS n_completed,
       sum(fare_amount) AS fare_sum, avg(fare_amount) AS fare_avg,
       min(fare_amount) AS fare_min, max(fare_amount) AS fare_max,
       count(DISTINCT rider_id) AS distinct_riders, count(DISTINCT driver_id) AS distinct_drivers
FROM cur WHERE pickup_ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_ROUTES_SQL = "WITH " + CURRENT_TRIPS_CTE + """,
routes AS (
  SELECT p.borough, pickup_zone, dropoff_zone, count(*) AS n_trips
  FROM cur JOIN zones p ON p.zone_id = cur.pickup_zone
           JOIN zones d ON d.zone_id = cur.dropoff_zone
  WHERE trip_status = 'completed'
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT 'all' AS scope,
         CAST(row_number() OVER (ORDER BY n_trips DESC, pickup_zone, dropoff_zone) AS INTEGER)
           AS position, pickup_zone, dropoff_zone, n_trips
  FROM routes
  UNION ALL
  SELECT borough AS scope,
         CAST(row_number() OVER (PARTITION BY borough
                                 ORDER BY n_trips DESC, pickup_zone, dropoff_zone) AS INTEGER),
         pickup_zone, dropoff_zone, n_trips
  FROM routes)
SELECT * FROM ranked WHERE (scope = 'all' AND position <= 10) OR (scope <> 'all' AND position <= 3)
"""

TIP_RATE_STATS_SQL = "WITH " + CURRENT_TRIPS_CTE + """,
r AS (
  SELECT CASE WHEN lower(trim(payment_type)) IN ('card', 'cash', 'wallet')
              THEN lower(trim(payment_type)) ELSE 'unknown' END AS ptype,
         CASE WHEN tip_amount IS NOT NULL AND fare_amount > 0
              THEN tip_amount / fare_amount END AS rate,
         fare_amount
  FROM cur WHERE trip_status = 'completed')
SELECT ptype, count(*) AS n_trips, count(rate) AS n_rated, avg(rate) AS mean_rate,
       round(100 * avg(rate), 2) AS mean_rate_pct,
       exp(avg(CASE WHEN fare_amount > 0 THEN ln(fare_amount) END)) AS geo_mean_fare
FROM r GROUP BY 1
"""

TRIP_DERIVED_MEASURES_SQL = "WITH " + CURRENT_TRIPS_CTE + """,
d AS (SELECT *, (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 6e7 AS duration_min FROM cur)
SELECT trip_id, duration_min, distance_km / (duration_min / 60.0) AS speed_kmh,
       fare_amount / distance_km AS fare_per_km, tip_amount IS NOT NULL AS tip_known,
       coalesce(passenger_count, 1) AS passengers
FROM d
WHERE trip_status = 'completed' AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
  AND duration_min BETWEEN 1 AND 300 AND distance_km > 0 AND distance_km <= 500
  AND (lower(trim(payment_type)) IN ('card', 'wallet') OR payment_type IS NULL)
"""

TRIPS_SCAN_WINDOW_SQL = """
SELECT trip_id, updated_at, pickup_ts, fare_amount FROM trips
WHERE pickup_zone = 77 AND pickup_ts >= TIMESTAMPTZ '2026-02-02 00:00:00+00'
  AND pickup_ts < TIMESTAMPTZ '2026-02-09 00:00:00+00'
"""

ZONE_MEDIAN_FARE_SQL = "WITH " + SILVER_CTE + """
SELECT pickup_zone, count(*) AS n_trips,
       quantile_cont(fare_amount, 0.5) AS median_fare,
       quantile_cont(fare_amount, 0.9) AS p90_fare,
       quantile_cont((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 6e7, 0.5) AS median_minutes
FROM silver WHERE trip_status = 'completed'
GROUP BY 1
"""

TRIP_CALENDAR_PARTS_SQL = "WITH " + CURRENT_TRIPS_CTE + """,
l AS (SELECT trip_id, timezone('Europe/Brussels', pickup_ts) AS lt FROM cur
      WHERE pickup_ts IS NOT NULL)
SELECT trip_id, CAST(lt AS DATE) AS local_date, CAST(weekofyear(lt) AS INTEGER) AS iso_week,
       CAST(isodow(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS local_hour,
       CAST(CAST(lt AS DATE) - (isodow(lt) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       last_day(CAST(lt AS DATE)) AS month_end,
       CAST(last_day(CAST(lt AS DATE)) - CAST(lt AS DATE) AS INTEGER) AS days_to_month_end,
       isodow(lt) >= 6 AS is_weekend
FROM l
"""

TRIP_HOUR_SPLIT_SQL = "WITH " + SILVER_CTE + """,
t AS (SELECT trip_id, pickup_ts, dropoff_ts, fare_amount FROM silver
      WHERE trip_status = 'completed' AND dropoff_ts > pickup_ts),
h AS (SELECT t.*, unnest(generate_series(date_trunc('hour', pickup_ts),
                                         date_trunc('hour', dropoff_ts),
                                         INTERVAL 1 HOUR)) AS hour_start FROM t),
m AS (SELECT *, (epoch_us(least(dropoff_ts, hour_start + INTERVAL 1 HOUR))
                 - epoch_us(greatest(pickup_ts, hour_start))) / 6e7 AS minutes FROM h)
SELECT trip_id, hour_start, minutes,
       fare_amount * minutes / ((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 6e7) AS fare_share
FROM m WHERE minutes > 0
"""

ZONE_HOURLY_SERIES_SQL = "WITH " + CURRENT_TRIPS_CTE + """,
grid AS (SELECT zone_id, unnest(generate_series(TIMESTAMPTZ '2026-01-01 00:00:00+00',
                                                TIMESTAMPTZ '2026-03-31 23:00:00+00',
                                                INTERVAL 1 HOUR)) AS hour_start
         FROM (SELECT DISTINCT zone_id FROM zones)),
c AS (SELECT pickup_zone AS zone_id, date_trunc('hour', pickup_ts) AS hour_start,
             count(*) AS n FROM cur
      WHERE trip_status = 'completed' AND pickup_ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT grid.zone_id, grid.hour_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_trips
      FROM grid LEFT JOIN c USING (zone_id, hour_start))
SELECT zone_id, hour_start, n_trips,
       avg(n_trips) OVER (PARTITION BY zone_id ORDER BY hour_start
                          ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS mean_24h
FROM s
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (
  SELECT *, (epoch_us(published_at) - epoch_us(updated_at)) / 3.6e9 AS delay_h,
         min(updated_at) OVER (PARTITION BY trip_id ORDER BY epoch_us(published_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_u
  FROM trips),
d AS (SELECT CAST(published_at AS DATE) AS publish_date, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM trips) GROUP BY 1),
a AS (
  SELECT CAST(published_at AS DATE) AS publish_date, count(*) AS n_rows,
         count(*) FILTER (WHERE delay_h > 1) AS n_late_1h,
         count(*) FILTER (WHERE delay_h > 24) AS n_late_1d,
         max(delay_h) AS max_delay_h,
         count(*) FILTER (WHERE prev_u < updated_at) AS n_versions
  FROM r GROUP BY 1)
SELECT a.*, a.n_rows - d.n_distinct AS n_redelivered FROM a JOIN d USING (publish_date)
"""


def tariff_intervals(tariffs: DataFrame) -> DataFrame:
    """Each tariff with the time it stops applying (the zone's next tariff; null if none)."""
    nxt = F.lead("effective_from").over(Window.partitionBy("zone_id").orderBy("effective_from"))
    return tariffs.withColumn("valid_to", nxt)


def trip_fare_audit(spark: SparkSession, base: str, tolerance: float = 0.05,
                    slack: float = 0.10) -> DataFrame:
    """Recompute completed fares from the tariff in effect at pickup and flag deviations.

    The tariff table is a small, size-checked dimension; turned into
    validity intervals it joins to trips on zone plus a range condition
    that matches exactly one version, as a broadcast hash join.
    """
    t = Tables(spark, base)
    columns = ["pickup_zone", "pickup_ts", "dropoff_ts", "distance_km", "fare_amount"]
    done = (completed(silver_trips(t.trips, t.zones, columns))
            .filter(F.col("dropoff_ts").isNotNull())
            .select("trip_id", "pickup_zone", "pickup_ts", "dropoff_ts", "distance_km",
                    "fare_amount"))
    tariffs = tariff_intervals(t.tariffs)
    cond = ((done["pickup_zone"] == tariffs["zone_id"])
            & (tariffs["effective_from"] <= done["pickup_ts"])
            & (tariffs["valid_to"].isNull() | (done["pickup_ts"] < tariffs["valid_to"])))
    minutes = minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))
    metered = F.col("base_fare") + F.col("per_km") * F.col("distance_km") \
        + F.col("per_minute") * minutes
    expected = F.round(F.greatest(F.col("min_fare"), metered) + F.col("airport_fee"), 2)
    rows = (done.join(tariffs, cond, "left")
            .select("trip_id", "tariff_id", expected.alias("expected_fare"), "fare_amount"))
    deviation = F.col("fare_amount") - F.col("expected_fare")
    return rows.select("trip_id", "tariff_id", "expected_fare", "fare_amount",
                       deviation.alias("deviation"),
                       (F.abs(deviation) > tolerance * F.col("expected_fare") + slack)
                       .alias("flagged"))


TRIP_FARE_AUDIT_SQL = "WITH " + SILVER_CTE + """,
t AS (SELECT *, lead(effective_from) OVER (PARTITION BY zone_id ORDER BY effective_from) AS valid_to
      FROM tariffs),
j AS (SELECT s.trip_id, t.tariff_id, s.fare_amount,
             round(greatest(t.min_fare, t.base_fare + t.per_km * s.distance_km
                   + t.per_minute * (epoch_us(s.dropoff_ts) - epoch_us(s.pickup_ts)) / 6e7)
                   + t.airport_fee, 2) AS expected_fare
      FROM silver s LEFT JOIN t ON t.zone_id = s.pickup_zone AND t.effective_from <= s.pickup_ts
                               AND (t.valid_to IS NULL OR s.pickup_ts < t.valid_to)
      WHERE s.trip_status = 'completed' AND s.dropoff_ts IS NOT NULL)
SELECT trip_id, tariff_id, expected_fare, fare_amount, fare_amount - expected_fare AS deviation,
       abs(fare_amount - expected_fare) > 0.05 * expected_fare + 0.10 AS flagged
FROM j
"""
