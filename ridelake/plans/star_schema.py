"""Star schema for trip reporting: driver, zone and date dimensions around the trip facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.temporal import asof_join
from ridelake.plans.drivers import DRIVERS_SCD2_HISTORY_SQL, driver_history_frame
from ridelake.plans.silver import SILVER_TRIPS_SQL, silver_trips
from ridelake.session import run_dir
from ridelake.sources.tables import Tables

UNKNOWN_DRIVER = -1
FACTS = ["driver_id", "pickup_zone", "dropoff_zone", "fare_amount", "tip_amount", "distance_km"]
VERSION = ["driver_key", "valid_to", "vehicle_type", "home_zone"]


def date_key(day) -> F.Column:
    """A date as a number such as 20260131."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def driver_dimension(history: DataFrame) -> DataFrame:
    """Every driver version with a key of its own, and the unknown driver.

    Keys are only unique once written: Spark may number rows anew each time it
    works them out.
    """
    versions = history.withColumn("driver_key", F.monotonically_increasing_id())
    unknown = history.sparkSession.range(1).select(F.lit(UNKNOWN_DRIVER).cast("long").alias("driver_key"))
    return versions.unionByName(unknown, allowMissingColumns=True)


def zone_dimension(zones: DataFrame, facts: DataFrame) -> DataFrame:
    """All zones, and a row without names for each code that only trips know."""
    used = facts.select(F.explode(F.array("pickup_zone", "dropoff_zone")).alias("zone_id")).na.drop().distinct()
    return zones.unionByName(used.join(zones, "zone_id", "left_anti"), allowMissingColumns=True)


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every date from the first trip to the last, with its calendar attributes."""
    span = facts.agg(F.min("pickup_ts").alias("first"), F.max("pickup_ts").alias("last"))
    days = span.select(F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("day"))
    return days.select(date_key("day").alias("date_key"), "day", F.year("day").alias("year"),
                       F.month("day").alias("month"), F.weekofyear("day").alias("week"),
                       (F.weekday("day") + 1).alias("weekday"))


def with_driver_version(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Trips with the struct ``version``: the driver version in effect at pickup, or null.

    The latest version that started by then is found day by day, so a driver
    with very many trips is no single group; it counts unless it had ended.
    """
    lasting = versions.filter("valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)")
    found = asof_join(trips.filter("driver_id IS NOT NULL"), lasting, "driver_id", "pickup_ts", "valid_from",
                      [], VERSION, out="version")
    in_effect = F.col("version.valid_to").isNull() | (F.col("pickup_ts") < F.col("version.valid_to"))
    return (found.withColumn("version", F.when(in_effect, F.col("version")))
            .unionByName(trips.filter("driver_id IS NULL"), allowMissingColumns=True))


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise an error unless every key in ``facts`` stands in its dimension exactly once."""
    for column, dimension in dimensions.items():
        keys = dimension.select(F.col(dimension.columns[0]).alias(column))
        used = facts.select(column).na.drop().distinct()
        wrong = used.join(keys.groupBy(column).count(), column, "left").filter("count IS NULL OR count > 1")
        if not wrong.isEmpty():
            raise ValueError(f"{column} {wrong.first()[0]} doesn't stand in its dimension once")


def trip_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Write driver, zone and date dimensions and the trip facts; return the facts with their driver version."""
    t = Tables(spark, base)
    folder = run_dir(spark, "trip_star")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    history = driver_history_frame(t.drivers, t.driver_updates)
    drivers = written("drivers", driver_dimension(history).select("driver_key", *history.columns))
    versioned = with_driver_version(silver_trips(t.trips, t.zones, ["pickup_ts", *FACTS]),
                                    drivers.filter(F.col("driver_key") != UNKNOWN_DRIVER))
    facts = written("facts", versioned.select(
        "trip_id", date_key("pickup_ts").alias("date_key"),
        F.coalesce("version.driver_key", F.lit(UNKNOWN_DRIVER)).alias("driver_key"), "driver_id",
        F.col("version.valid_from").alias("version_from"), "version.vehicle_type",
        F.col("version.home_zone").alias("driver_home_zone"), "pickup_zone", "dropoff_zone", "trip_status",
        "fare_amount", "tip_amount", "distance_km", "pickup_ts"))
    zones = written("zones", zone_dimension(t.zones, facts))
    dates = written("dates", date_dimension(facts))
    check_keys(facts, {"driver_key": drivers, "pickup_zone": zones, "dropoff_zone": zones, "date_key": dates})
    return facts.drop("pickup_ts")


# Reference SQL without driver_key, whose values are free.
TRIP_STAR_SCHEMA_SQL = f"""
WITH silver AS ({SILVER_TRIPS_SQL}), history AS ({DRIVERS_SCD2_HISTORY_SQL})
SELECT trip_id, strftime(pickup_ts, '%Y%m%d')::INTEGER AS date_key, s.driver_id, h.valid_from AS version_from,
       h.vehicle_type, h.home_zone AS driver_home_zone, pickup_zone, dropoff_zone, trip_status, fare_amount,
       tip_amount, distance_km
FROM silver s LEFT JOIN history h
  ON h.driver_id = s.driver_id AND h.valid_from <= s.pickup_ts AND (h.valid_to IS NULL OR s.pickup_ts < h.valid_to)
"""
