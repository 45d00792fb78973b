"""How many cars would do if trips from one zone to one borough were shared.

Trips join the ride opened last while it is young enough and has seats left, so
every ride depends on the one before.  Still no task walks through all trips of
a busy route.  A ride lasts minutes and takes few trips, so a block of one hour
hands the next at most ``SEATS - 1`` of its first trips.  Each block works out
what it would hand on for every number it may be handed itself; these answers,
a few numbers an hour, are then followed along the route.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ridelake.plans.silver import silver_trips
from ridelake.plans.trip_reports import completed
from ridelake.session import checkpointed, run_dir
from ridelake.sources.tables import Tables

SEATS = 4
WAIT_MICROS = 10 * 60 * 1_000_000
ROUTE = ["pickup_zone", "borough"]
NUMBERS = ArrayType(IntegerType())


@F.pandas_udf(NUMBERS)
def ride_sizes(times: pd.Series, seats: pd.Series, own: pd.Series) -> pd.Series:
    """For each of a block's ``own`` trips: how many trips a ride opened by it takes."""
    def sizes(at, taken, n):
        at, taken, found = at.tolist(), taken.tolist(), []
        for i in range(n):
            j, full = i + 1, taken[i]
            while j < len(at) and at[j] - at[i] <= WAIT_MICROS and full + taken[j] <= SEATS:
                full += taken[j]
                j += 1
            found.append(j - i)
        return found
    return pd.Series([sizes(*block) for block in zip(times, seats, own)])


def opened(sizes, first: int) -> list[int]:
    """Positions of the trips that open rides from trip ``first`` on, and where the last ride ends."""
    starts = [first]
    while starts[-1] < len(sizes):
        starts.append(starts[-1] + int(sizes[starts[-1]]))
    return starts


@F.pandas_udf(NUMBERS)
def ride_starts(sizes: pd.Series, first: pd.Series) -> pd.Series:
    return pd.Series([opened(*block) for block in zip(sizes, first)])


@F.pandas_udf(NUMBERS)
def handed_on(sizes: pd.Series) -> pd.Series:
    """Trips of the next block that a block's last ride takes, for 0 to SEATS - 1 trips taken from itself."""
    return pd.Series([[max(opened(s, first)[-1] - len(s), 0) for first in range(SEATS)] for s in sizes])


@F.pandas_udf(NUMBERS)
def taken_before(hours: pd.Series, answers: pd.Series) -> pd.Series:
    """For each block of a route, in order: how many of its first trips the block before took."""
    def follow(hour, answer):
        taken, found = 0, []
        for i in range(len(hour)):
            taken = taken if i and hour[i] == hour[i - 1] + 1 else 0
            found.append(taken)
            taken = int(answer[i * SEATS + taken])
        return found
    return pd.Series([follow(*route) for route in zip(hours, answers)])


def shared_rides(trips: DataFrame) -> DataFrame:
    """The ride of each trip, for ``trips`` with ROUTE, pickup_ts, trip_id and ``seats`` (1 or more).

    A null zone or borough is a route like any other.
    """
    trip = F.struct(F.unix_micros("pickup_ts").alias("at"), "trip_id", "seats")
    hour = F.floor(F.unix_micros("pickup_ts") / 3_600_000_000)
    # Keys packed into a struct join and group alike, nulls included.
    blocks = (trips.groupBy(F.struct(*ROUTE).alias("route"), hour.alias("hour"))
              .agg(F.sort_array(F.collect_list(trip)).alias("trips")))
    following = blocks.select("route", (F.col("hour") - 1).alias("hour"), F.slice("trips", 1, SEATS - 1).alias("next"))
    reach = blocks.join(following, ["route", "hour"], "left").select(
        "route", "hour", F.size("trips").alias("own"),
        F.when(F.col("next").isNull(), F.col("trips")).otherwise(F.concat("trips", "next")).alias("trips"))
    sized = checkpointed(reach.withColumn("sizes", ride_sizes("trips.at", "trips.seats", "own")))
    answers = sized.select("route", F.struct("hour", handed_on("sizes").alias("answers")).alias("block"))
    routes = answers.groupBy("route").agg(F.sort_array(F.collect_list("block")).alias("blocks"))
    entries = (routes.withColumn("taken", taken_before("blocks.hour", F.flatten("blocks.answers")))
               .select("route", F.inline(F.arrays_zip(F.col("blocks.hour").alias("hour"), "taken"))))
    rides = (sized.join(entries, ["route", "hour"]).withColumn("starts", ride_starts("sizes", "taken"))
             .select("trips", "starts", F.explode(F.sequence(F.lit(0), F.size("starts") - 1)).alias("i"))
             .filter(F.col("i") < F.size("starts") - 1)
             .select(F.slice("trips", F.col("starts")[F.col("i")] + 1,
                             F.col("starts")[F.col("i") + 1] - F.col("starts")[F.col("i")]).alias("ride")))
    passengers = F.aggregate("ride.seats", F.lit(0).cast("long"), lambda total, n: total + n)
    return (rides.select("ride", passengers.alias("ride_passengers"), F.posexplode("ride").alias("pos", "trip"))
            .select("trip.trip_id", F.col("ride")[0]["trip_id"].alias("ride_id"), (F.col("pos") + 1).alias("seq"),
                    F.size("ride").cast("long").alias("ride_trips"), "ride_passengers"))


def shared_ride_plan(spark: SparkSession, base: str) -> DataFrame:
    """Write the ride each completed trip would share; return the plan."""
    t = Tables(spark, base)
    boroughs = t.zones.select(F.col("zone_id").alias("dropoff_zone"), "borough")
    done = completed(silver_trips(t.trips, t.zones, ["pickup_ts", "pickup_zone", "dropoff_zone", "passenger_count"]))
    seats = F.greatest(F.coalesce("passenger_count", F.lit(1)), F.lit(1))
    path = f"{run_dir(spark, 'shared_rides')}/plan"
    shared_rides(done.join(boroughs, "dropoff_zone").withColumn("seats", seats)).write.parquet(path)
    return spark.read.parquet(path)
