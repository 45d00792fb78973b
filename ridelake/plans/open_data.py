"""Trip records published so that no rider can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.silver import silver_trips
from ridelake.plans.trip_reports import completed
from ridelake.session import checkpointed, run_dir
from ridelake.sources.tables import Tables

# What a record tells of its place and time, finest first.
LEVELS = [("pickup_zone", "dropoff_zone", "day"), ("pickup_zone", "dropoff_borough", "day"),
          ("pickup_borough", "dropoff_borough", "day"), ("pickup_borough", "dropoff_borough", "month")]
CELL = ["pickup_zone", "dropoff_zone", "day"]


def same(left: DataFrame, right: DataFrame, keys) -> list:
    """Join conditions under which null equals null."""
    return [left[k].eqNullSafe(right[f"_{k}"]) for k in keys]


def renamed(df: DataFrame, keys) -> DataFrame:
    return df.withColumnsRenamed({k: f"_{k}" for k in keys})


def cell_levels(trips: DataFrame, min_riders: int) -> DataFrame:
    """The level at which each cell of the finest level is published (null: withheld), with its trips.

    Every level's groups are unions of the finest level's cells, so a cell is
    published as a whole and levels are found from the riders of each cell alone.
    """
    places = ["pickup_borough", "dropoff_borough", "month"]
    left = checkpointed(trips.groupBy(*CELL, *places, "rider_id").agg(F.count(F.lit(1)).alias("trips")))
    found = None
    for level, keys in enumerate(LEVELS, 1):
        # Trips without a rider count as a rider each.
        riders = F.count_distinct("rider_id") + F.coalesce(F.sum(F.when(F.col("rider_id").isNull(), F.col("trips"))),
                                                           F.lit(0))
        crowds = renamed(left.groupBy(*keys).agg(riders.alias("riders")).filter(F.col("riders") >= min_riders), keys)
        judged = checkpointed(left.join(crowds, same(left, crowds, keys), "left")
                              .select(*left.columns, F.when(F.col("riders").isNotNull(), level).alias("level")))
        done, left = judged.filter("level IS NOT NULL"), judged.filter("level IS NULL").drop("level")
        found = done if found is None else found.unionByName(done)
    withheld = left.withColumn("level", F.lit(None).cast("int"))
    return found.unionByName(withheld).groupBy(*CELL, "level").agg(F.sum("trips").alias("trips"))


def publish_trips(trips: DataFrame, zones: DataFrame, folder: str, min_riders: int = 5) -> DataFrame:
    """Write each trip at the finest level whose group has ``min_riders`` riders, and a report.

    ``folder/trips`` has no ids.  ``folder/report`` counts trips per level, those
    withheld under a null level.  Returns the published trips.
    """
    boroughs = zones.select("zone_id", "borough")
    place = lambda end: boroughs.select(F.col("zone_id").alias(f"{end}_zone"), F.col("borough").alias(f"{end}_borough"))
    day = F.to_date("pickup_ts")
    placed = (trips.join(place("pickup"), "pickup_zone", "left").join(place("dropoff"), "dropoff_zone", "left")
              .select("pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough", day.alias("day"),
                      F.trunc(day, "month").alias("month"), "rider_id", "fare_amount", "distance_km"))
    placed = checkpointed(placed)
    levels = checkpointed(cell_levels(placed, min_riders))
    levels.groupBy("level").agg(F.sum("trips").alias("trips")).write.parquet(f"{folder}/report")
    cells = renamed(levels.filter("level IS NOT NULL").drop("trips"), CELL)
    level = F.col("level")
    (placed.join(cells, same(placed, cells, CELL))
     .select("level", "pickup_borough", "dropoff_borough",
             F.when(level <= 2, F.col("pickup_zone")).alias("pickup_zone"),
             F.when(level == 1, F.col("dropoff_zone")).alias("dropoff_zone"),
             F.when(level == 4, F.col("month")).otherwise(F.col("day")).alias("period"),
             F.floor("fare_amount").alias("fare"), F.floor("distance_km").alias("km"))
     .write.parquet(f"{folder}/trips"))
    return trips.sparkSession.read.parquet(f"{folder}/trips")


def trips_open_data(spark: SparkSession, base: str) -> DataFrame:
    """Publish all completed trips as open data; return the published table."""
    t = Tables(spark, base)
    columns = ["rider_id", "pickup_ts", "pickup_zone", "dropoff_zone", "fare_amount", "distance_km"]
    return publish_trips(completed(silver_trips(t.trips, t.zones, columns)), t.zones, run_dir(spark, "open_data"))


# Level by level, as published: each takes what the finer ones left.
TRIPS_OPEN_DATA_SQL = """
WITH cur AS (
  SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1),
t AS (
  SELECT trip_id, pickup_zone AS pz, dropoff_zone AS dz, p.borough AS pb, d.borough AS db,
         pickup_ts::DATE AS day, date_trunc('month', pickup_ts)::DATE AS month,
         coalesce(rider_id::VARCHAR, 'trip ' || trip_id) AS rider,
         floor(fare_amount)::BIGINT AS fare, floor(distance_km)::BIGINT AS km
  FROM cur JOIN zones p ON p.zone_id = pickup_zone LEFT JOIN zones d ON d.zone_id = dropoff_zone
  WHERE trip_status = 'completed' AND dropoff_ts >= pickup_ts AND distance_km BETWEEN 0 AND 500
    AND fare_amount >= 0 AND (dropoff_zone IS NULL OR d.zone_id IS NOT NULL)),
a AS (SELECT *, count(DISTINCT rider) OVER (PARTITION BY pz, dz, day) AS n FROM t),
b AS (SELECT * EXCLUDE n, count(DISTINCT rider) OVER (PARTITION BY pz, db, day) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE n, count(DISTINCT rider) OVER (PARTITION BY pb, db, day) AS n FROM b WHERE n < 5),
d AS (SELECT * EXCLUDE n, count(DISTINCT rider) OVER (PARTITION BY pb, db, month) AS n FROM c WHERE n < 5)
SELECT 1::INTEGER AS level, pb AS pickup_borough, db AS dropoff_borough, pz AS pickup_zone, dz AS dropoff_zone,
       day AS period, fare, km FROM a WHERE n >= 5
UNION ALL SELECT 2, pb, db, pz, NULL, day, fare, km FROM b WHERE n >= 5
UNION ALL SELECT 3, pb, db, NULL, NULL, day, fare, km FROM c WHERE n >= 5
UNION ALL SELECT 4, pb, db, NULL, NULL, month, fare, km FROM d WHERE n >= 5
"""
