"""The free driver nearest to each ride request, to judge dispatching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import EARTH_RADIUS_KM, haversine_km, meets_surface, unit_vector_cell
from ridelake.plans.pings import adjacent_cells
from ridelake.plans.silver import current_trips
from ridelake.session import checkpointed
from ridelake.sources.tables import Tables

MICROS_KNOWN = 15 * 60 * 1_000_000


def slot(micros: Column) -> Column:
    return F.floor(micros / MICROS_KNOWN)


def free_positions(pings: DataFrame) -> DataFrame:
    """Where free drivers were: each ping counts until the driver's next one, for 15 minutes at most.

    Pings are ordered within a driver's day, and days are linked by their first pings.
    Of pings at one instant the largest ping_id counts, and one copy of repeated rows.
    """
    rows = pings.select("driver_id", "ping_id", "trip_id", "lat", "lon", F.unix_micros("event_ts").alias("since"),
                        F.to_date("event_ts").alias("day"))
    next_day = rows.groupBy("driver_id", F.date_sub("day", 1).alias("day")).agg(F.min("since").alias("tomorrow"))
    following = F.lead("since").over(Window.partitionBy("driver_id", "day").orderBy("since", "ping_id"))
    until = F.least(F.col("since") + MICROS_KNOWN, F.coalesce("following", "tomorrow") - 1)
    return (rows.withColumn("following", following).join(next_day, ["driver_id", "day"], "left")
            .filter("trip_id IS NULL").withColumn("until", until).filter("until >= since")
            .select("driver_id", "ping_id", "lat", "lon", "since", "until"))


def nearest_free_driver(requests: DataFrame, positions: DataFrame, reach_km: float = 2.0) -> DataFrame:
    """Per request (trip_id, trip_status, at, lat, lon): the nearest driver free at that instant, or nulls.

    Requests meet the positions of their time slot in their own and the adjacent
    cubes of edge ``reach_km``, as far as the earth's surface passes through them.  A driver found within that reach is the nearest
    of all; only requests without one look again, eight times as far.
    """
    timed = checkpointed(positions.withColumn("slot", F.explode(F.sequence(slot(F.col("since")), slot(F.col("until"))))))
    columns, found, left = requests.columns, None, requests
    while True:
        cell = unit_vector_cell(F.col("lat"), F.col("lon"), reach_km)
        near = timed.select("driver_id", "ping_id", F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"), "since",
                            "until", "slot", cell.alias("cell"))
        probes = (left.withColumns({"slot": slot(F.col("at")), "own": cell})
                  .select("trip_id", "at", "lat", "lon", "slot", F.explode(adjacent_cells("own")).alias("cell"))
                  .filter(meets_surface(F.col("cell"), reach_km)))
        km = haversine_km(F.col("lat"), F.col("lon"), F.col("d_lat"), F.col("d_lon"))
        best = (probes.join(near, ["slot", "cell"]).filter("at BETWEEN since AND until")
                .groupBy("trip_id").agg(F.min(F.struct(km.alias("km"), "driver_id", "ping_id")).alias("best")))
        tried = checkpointed(left.join(best, "trip_id", "left"))
        last = reach_km > 3.1416 * EARTH_RADIUS_KM
        settled = F.lit(last) | F.coalesce(F.col("best.km") <= reach_km, F.lit(False))
        done = tried.filter(settled)
        found = done if found is None else found.unionByName(done)
        left = tried.filter(~settled).select(*columns)
        if last or left.isEmpty():
            break
        reach_km *= 8
    return found.select("trip_id", "trip_status", F.col("best.driver_id").alias("nearest_driver_id"),
                        F.col("best.ping_id").alias("ping_id"), F.col("best.km").alias("distance_km"))


def dispatch_nearest_driver(spark: SparkSession, base: str) -> DataFrame:
    """For each request, whatever became of it: the free driver nearest to its pickup zone's center."""
    t = Tables(spark, base)
    places = t.zones.select(F.col("zone_id").alias("pickup_zone"), F.col("center_lat").alias("lat"),
                            F.col("center_lon").alias("lon"))
    requests = (current_trips(t.trips.select("trip_id", "updated_at", "trip_status", "pickup_ts", "pickup_zone"))
                .filter("pickup_ts IS NOT NULL").join(places, "pickup_zone")
                .select("trip_id", "trip_status", F.unix_micros("pickup_ts").alias("at"), "lat", "lon"))
    return nearest_free_driver(checkpointed(requests), free_positions(t.pings))


# Compares every request with the last ping of every driver.
DISPATCH_NEAREST_DRIVER_SQL = """
WITH requests AS (
  SELECT trip_id, trip_status, pickup_ts, center_lat AS lat, center_lon AS lon
  FROM (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
  JOIN zones ON zone_id = pickup_zone WHERE pickup_ts IS NOT NULL),
seen AS (
  SELECT r.trip_id, p.driver_id, max({'ts': p.event_ts, 'ping_id': p.ping_id, 'busy': p.trip_id IS NOT NULL,
                                      'lat': p.lat, 'lon': p.lon}) AS p
  FROM requests r JOIN pings p ON p.event_ts BETWEEN r.pickup_ts - INTERVAL 15 MINUTE AND r.pickup_ts
  GROUP BY r.trip_id, p.driver_id),
near AS (
  SELECT trip_id, driver_id, p.ping_id AS ping_id,
         2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(p.lat - r.lat) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - r.lon) / 2), 2)))) AS km
  FROM seen JOIN requests r USING (trip_id) WHERE NOT p.busy
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY km, driver_id) = 1)
SELECT trip_id, trip_status, driver_id AS nearest_driver_id, ping_id, km AS distance_km
FROM requests LEFT JOIN near USING (trip_id)
"""
