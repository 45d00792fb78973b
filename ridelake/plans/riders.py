"""Rider accounts: privacy, identity resolution, referrals, retention.

Contact data is compared in normalized form (trimmed, lower-cased e-mail;
phone digits without the country prefix), so accounts that differ only in
formatting are recognised as the same person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import has_visible_text, normalized_email, phone_digits, phone_key
from ridelake.operators.graph import (chain_roots, connected_components, descendant_counts,
                                      star_edges)
from ridelake.plans.silver import silver_trips
from ridelake.plans.trip_reports import completed
from ridelake.session import run_dir
from ridelake.sources.tables import Tables


def masked_riders(riders: DataFrame) -> DataFrame:
    """Analyst view of riders: hashed e-mail, last four phone digits, no names."""
    email = normalized_email(F.col("email"))
    digits = phone_digits(F.col("phone"))
    return (riders.filter(F.col("erasure_requested_at").isNull())
            .select("rider_id",
                    F.when(email.isNotNull(), F.sha2(email, 256)).alias("email_hash"),
                    F.when(F.length(digits) >= 4, F.substring(digits, -4, 4)).alias("phone_last4"),
                    "signup_ts", "home_zone", "referred_by"))


def riders_pii_masked(spark: SparkSession, base: str) -> DataFrame:
    """Write the masked rider table for analysts and return it."""
    masked = masked_riders(Tables(spark, base).riders)
    path = run_dir(spark, "riders_masked")
    masked.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def riders_with_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Riders with at least one written comment, once each (a semi join)."""
    t = Tables(spark, base)
    wrote = (t.feedback.filter(F.col("rider_id").isNotNull() & has_visible_text(F.col("comment")))
             .select("rider_id"))
    return t.riders.join(wrote, "rider_id", "left_semi").select("rider_id", "signup_ts")


def shared_contacts(spark: SparkSession, base: str) -> DataFrame:
    """E-mail addresses used by drivers and riders both, and by riders only."""
    t = Tables(spark, base)
    r = (t.riders.select(normalized_email(F.col("email")).alias("email"))
         .filter(F.col("email").isNotNull())
         .groupBy("email").agg(F.count(F.lit(1)).alias("n_riders")))
    d = (t.drivers.select(normalized_email(F.col("email")).alias("email"))
         .filter(F.col("email").isNotNull())
         .groupBy("email").agg(F.count(F.lit(1)).alias("n_drivers")))
    joined = r.join(d, "email", "left")
    return joined.select(
        F.when(F.col("n_drivers").isNotNull(), F.lit("both")).otherwise(F.lit("rider_only"))
        .alias("relation"),
        "email", "n_riders", F.coalesce("n_drivers", F.lit(0)).cast("long").alias("n_drivers"))


def rider_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each first-trip monthly cohort that rides again in later months."""
    t = Tables(spark, base)
    columns = ["rider_id", "pickup_ts"]
    months = (completed(silver_trips(t.trips, t.zones, columns))
              .filter(F.col("rider_id").isNotNull())
              .select("rider_id", F.trunc(F.to_date("pickup_ts"), "month").alias("month"))
              .distinct())
    cohorts = months.groupBy("rider_id").agg(F.min("month").alias("cohort"))
    active = (months.join(cohorts, "rider_id")
              .withColumn("month_offset",
                          F.months_between("month", "cohort").cast("int"))
              .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "cohort")
            .select("cohort", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def duplicate_account_groups(riders: DataFrame) -> DataFrame:
    """Accounts linked by a shared normalized e-mail or phone, as components."""
    keys = (riders.select("rider_id", F.concat(F.lit("e:"), normalized_email(F.col("email")))
                          .alias("key"))
            .unionByName(riders.select("rider_id", F.concat(F.lit("p:"), phone_key(F.col("phone")))
                                       .alias("key")))
            .filter(F.col("key").isNotNull()))
    edges = star_edges(keys, "rider_id", "key")
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component").filter(F.col("group_size") >= 2)
            .select(F.col("node").alias("rider_id"), F.col("component").alias("group_id"),
                    "group_size"))


def rider_duplicate_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Group rider accounts that belong to one person by shared e-mail or phone."""
    return duplicate_account_groups(Tables(spark, base).riders)


def referral_chains(riders: DataFrame) -> DataFrame:
    """Root referrer, depth and downline size of every rider."""
    ids = riders.select(F.col("rider_id").alias("node")).distinct()
    links = (riders.select(F.col("rider_id").alias("node"), F.col("referred_by").alias("parent"))
             .filter(F.col("parent").isNotNull() & (F.col("parent") != F.col("node")))
             .join(ids.withColumnRenamed("node", "parent"), "parent", "left_semi"))
    parents = (ids.join(links, "node", "left")
               .groupBy("node").agg(F.min("parent").alias("parent")))
    roots = chain_roots(parents)
    finite = roots.filter(F.col("root").isNotNull()).select("node")
    down = descendant_counts(parents, finite)
    return (roots.join(down, "node", "left")
            .select(F.col("node").alias("rider_id"), F.col("root").alias("root_id"), "depth",
                    F.coalesce("downline", F.lit(0)).cast("long").alias("downline")))


def referral_chain_depth(spark: SparkSession, base: str) -> DataFrame:
    """Resolve each rider's referral chain to its root, with depth and downline."""
    return referral_chains(Tables(spark, base).riders)


def card_rings(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Riders linked through shared payment cards, with ring size and chargebacks."""
    trip_rider = (trips.filter(F.col("rider_id").isNotNull())
                  .select("trip_id", "rider_id").distinct())
    links = (payments.select("trip_id", "card_hash").join(trip_rider, "trip_id")
             .select("rider_id", "card_hash").distinct())
    comps = connected_components(star_edges(links, "rider_id", "card_hash"))
    ring_riders = comps.groupBy("component").agg(F.count(F.lit(1)).alias("n_riders"))
    card_ring = (links.join(comps, links["rider_id"] == comps["node"])
                 .select("card_hash", "component").distinct())
    ring_cards = (card_ring.groupBy("component")
                  .agg(F.count(F.lit(1)).alias("n_cards")))
    ring_chargebacks = (payments.select("card_hash", "chargeback").join(card_ring, "card_hash")
                        .groupBy("component")
                        .agg(F.sum(F.coalesce("chargeback", F.lit(0))).cast("long")
                             .alias("chargebacks")))
    return (comps.join(ring_riders.filter(F.col("n_riders") >= 2), "component")
            .join(ring_cards, "component").join(ring_chargebacks, "component", "left")
            .select(F.col("node").alias("rider_id"), F.col("component").alias("ring_id"),
                    "n_riders", "n_cards",
                    F.coalesce("chargebacks", F.lit(0)).cast("long").alias("chargebacks")))


def card_sharing_rings(spark: SparkSession, base: str) -> DataFrame:
    """Rings of riders sharing payment cards, for fraud review."""
    t = Tables(spark, base)
    return card_rings(t.payments, t.trips)


# Reference SQL for the rider jobs.
RIDERS_PII_MASKED_SQL = """
SELECT rider_id,
       CASE WHEN length(lower(trim(email))) > 0 THEN sha256(lower(trim(email))) END AS email_hash,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 4
            THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) END AS phone_last4,
       signup_ts, home_zone, referred_by
FROM riders WHERE erasure_requested_at IS NULL
"""

RIDERS_WITH_FEEDBACK_SQL = """
SELECT rider_id, signup_ts FROM riders r
WHERE EXISTS (SELECT 1 FROM feedback f WHERE f.rider_id = r.rider_id
              AND regexp_matches(f.comment, '[^\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]'))
"""

SHARED_CONTACTS_SQL = """
WITH r AS (SELECT lower(trim(email)) AS email, count(*) AS n_riders FROM riders
           WHERE length(lower(trim(email))) > 0 GROUP BY 1),
d AS (SELECT lower(trim(email)) AS email, count(*) AS n_drivers FROM drivers
      WHERE length(lower(trim(email))) > 0 GROUP BY 1)
SELECT CASE WHEN d.n_drivers IS NOT NULL THEN 'both' ELSE 'rider_only' END AS relation,
       r.email, r.n_riders, CAST(coalesce(d.n_drivers, 0) AS BIGINT) AS n_drivers
FROM r LEFT JOIN d USING (email)
"""

RIDER_COHORT_RETENTION_SQL = """
WITH cur AS (SELECT * FROM trips
             QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1),
s AS (SELECT * FROM cur
      WHERE pickup_ts IS NOT NULL
        AND NOT (trip_status = 'completed' AND (dropoff_ts IS NULL OR dropoff_ts < pickup_ts))
        AND distance_km >= 0 AND distance_km <= 500 AND fare_amount >= 0
        AND pickup_zone IN (SELECT zone_id FROM zones)
        AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))
        AND trip_status = 'completed' AND rider_id IS NOT NULL),
m AS (SELECT DISTINCT rider_id, CAST(date_trunc('month', pickup_ts) AS DATE) AS month FROM s),
c AS (SELECT rider_id, min(month) AS cohort FROM m GROUP BY 1),
a AS (SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS month_offset,
             count(*) AS active FROM m JOIN c USING (rider_id) GROUP BY 1, 2),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, month_offset, cohort_size, active, active / cohort_size AS retention
FROM a JOIN z USING (cohort)
"""
