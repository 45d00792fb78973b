"""Rider profiles that bring trips, payments, comments and referrals together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.silver import silver_trips
from ridelake.session import run_dir
from ridelake.sources.tables import Tables


def rider_profiles(riders: DataFrame, silver: DataFrame, payments: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per rider who hasn't asked to be forgotten, with or without any activity.

    Chargebacks are counted per trip and comments and referrals per rider before
    they are joined, so none multiplies the figures of another.
    """
    charged = payments.filter("chargeback = 1").groupBy("trip_id").agg(F.count(F.lit(1)).alias("chargebacks"))
    done = F.col("trip_status") == "completed"
    spent = F.col("fare_amount") + F.coalesce("tip_amount", F.lit(0.0)) + F.col("tolls_amount")
    # Zones are counted on the way, so a rider's trips are combined before they are shuffled.
    by_zone = (silver.filter("rider_id IS NOT NULL").join(charged, "trip_id", "left")
               .groupBy("rider_id", "pickup_zone")
               .agg(F.count(F.when(done, 1)).alias("n"), F.sum(F.when(done, spent)).alias("spent"),
                    F.max(F.when(done, F.col("pickup_ts"))).alias("last"), F.sum("chargebacks").alias("chargebacks")))
    busiest = F.max(F.when(F.col("n") > 0, F.struct(F.col("n"), (-F.col("pickup_zone")).alias("zone"))))
    rides = by_zone.groupBy("rider_id").agg(
        F.sum("n").alias("n_trips"), F.sum("spent").alias("total_spent"), F.max("last").alias("last_pickup_ts"),
        (-busiest["zone"]).alias("top_zone"), F.sum("chargebacks").alias("n_chargebacks"))
    comments = feedback.groupBy("rider_id").agg(F.count(F.lit(1)).alias("n_feedback"), F.avg("stars").alias("avg_stars"))
    referrals = (riders.groupBy(F.col("referred_by").alias("rider_id"))
                 .agg(F.count(F.lit(1)).alias("n_referred")))
    return (riders.filter("erasure_requested_at IS NULL").select("rider_id", "signup_ts")
            .join(rides, "rider_id", "left").join(comments, "rider_id", "left").join(referrals, "rider_id", "left")
            .fillna(0, ["n_trips", "total_spent", "n_chargebacks", "n_feedback", "n_referred"])
            .select("rider_id", "signup_ts", "n_trips", "total_spent", "last_pickup_ts", "top_zone", "n_chargebacks",
                    "n_feedback", "avg_stars", "n_referred"))


def rider_360(spark: SparkSession, base: str) -> DataFrame:
    """Write the profile of every rider for support and marketing; return the table."""
    t = Tables(spark, base)
    columns = ["rider_id", "pickup_ts", "pickup_zone", "fare_amount", "tip_amount", "tolls_amount"]
    path = f"{run_dir(spark, 'rider_360')}/profiles"
    rider_profiles(t.riders, silver_trips(t.trips, t.zones, columns), t.payments, t.feedback).write.parquet(path)
    return spark.read.parquet(path)


RIDER_360_SQL = """
WITH silver AS (
  SELECT * FROM (SELECT * FROM trips
                 QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
  WHERE pickup_ts IS NOT NULL
    AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
    AND distance_km BETWEEN 0 AND 500 AND fare_amount >= 0
    AND pickup_zone IN (SELECT zone_id FROM zones)
    AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))),
done AS (SELECT * FROM silver WHERE trip_status = 'completed'),
zone_counts AS (SELECT rider_id, pickup_zone, count(*) AS n FROM done GROUP BY rider_id, pickup_zone),
top AS (SELECT * FROM zone_counts
        QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY n DESC, pickup_zone) = 1)
SELECT r.rider_id, r.signup_ts,
       (SELECT count(*) FROM done d WHERE d.rider_id = r.rider_id) AS n_trips,
       coalesce((SELECT sum(fare_amount + coalesce(tip_amount, 0) + tolls_amount) FROM done d
                 WHERE d.rider_id = r.rider_id), 0) AS total_spent,
       (SELECT max(pickup_ts) FROM done d WHERE d.rider_id = r.rider_id) AS last_pickup_ts,
       (SELECT pickup_zone FROM top WHERE top.rider_id = r.rider_id) AS top_zone,
       (SELECT count(*) FROM payments p JOIN silver s USING (trip_id)
        WHERE p.chargeback = 1 AND s.rider_id = r.rider_id) AS n_chargebacks,
       (SELECT count(*) FROM feedback f WHERE f.rider_id = r.rider_id) AS n_feedback,
       (SELECT avg(stars) FROM feedback f WHERE f.rider_id = r.rider_id) AS avg_stars,
       (SELECT count(*) FROM riders o WHERE o.referred_by = r.rider_id) AS n_referred
FROM riders r WHERE r.erasure_requested_at IS NULL
"""
