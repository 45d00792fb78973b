"""Weekly driver payouts that settle corrections of weeks already paid.

Trip records are corrected, cancelled, moved to another driver or published
late after their week was paid.  A payout is therefore what a driver's trips
earned as far as known on the payout date, less all that was paid before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators.versions import latest_by
from ridelake.plans.silver import CHECKED_COLUMNS, with_reasons
from ridelake.session import run_dir
from ridelake.sources.snapshots import SnapshotTable, date_partition
from ridelake.sources.tables import Tables

MONEY = "decimal(14,2)"
PAYOUTS = f"driver_id long, payout_date date, week_earned {MONEY}, corrections {MONEY}, payout {MONEY}"


def next_monday(ts: Column) -> Column:
    """The first Monday, 00:00 UTC, after ``ts``."""
    return F.date_add(F.to_date(F.date_trunc("week", ts)), 7)


def known_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """What was known of each trip, from one payout date (``known``) to the next change (``until``).

    ``earned`` is 0 while the known version is invalid, not completed or without a driver.
    """
    columns = {*CHECKED_COLUMNS, "driver_id", "tip_amount", "tolls_amount"}
    records = trips.select(*columns, next_monday(F.col("published_at")).alias("known"))
    weekly = with_reasons(latest_by(records, ["trip_id", "known"], ["updated_at"]), zones)
    earns = (F.size("reasons") == 0) & (F.col("trip_status") == "completed") & F.col("driver_id").isNotNull()
    amount = F.col("fare_amount") + F.coalesce("tip_amount", F.lit(0.0)) + F.col("tolls_amount")
    version = F.struct("updated_at", "driver_id", "pickup_ts",
                       F.when(earns, amount).otherwise(0.0).cast(MONEY).alias("earned"))
    # A trip has few versions, so its window is small whatever the table's size.
    by_week = Window.partitionBy("trip_id").orderBy("known")
    newest = F.max(version).over(by_week.rowsBetween(Window.unboundedPreceding, 0))
    return (weekly.select("trip_id", "known", newest.alias("now"))
            .select("trip_id", "known", F.lead("known").over(by_week).alias("until"), "now",
                    F.lag("now").over(by_week).alias("before")))


def driver_dues(trips: DataFrame, zones: DataFrame, last: dt.date) -> DataFrame:
    """Per driver and payout date up to ``last``: ``week_earned``, and ``owed`` more than a week before."""
    week_paid = next_monday(F.col("now.pickup_ts"))
    in_time = ((week_paid >= F.col("known")) & (week_paid <= F.lit(last))
               & (F.col("until").isNull() | (week_paid < F.col("until"))))
    nothing = F.lit(0).cast(MONEY)

    def entry(driver: str, date: Column, week_earned: Column, owed: Column) -> Column:
        return F.struct(F.col(driver).alias("driver_id"), date.alias("payout_date"),
                        week_earned.cast(MONEY).alias("week_earned"), owed.cast(MONEY).alias("owed"))

    entries = F.array(entry("now.driver_id", F.col("known"), nothing, F.col("now.earned")),
                      entry("before.driver_id", F.col("known"), nothing, -F.col("before.earned")),
                      entry("now.driver_id", F.when(in_time, week_paid), F.col("now.earned"), nothing))
    return add_up(known_trips(trips, zones).select(F.inline(entries))
                  .filter("driver_id IS NOT NULL AND payout_date IS NOT NULL AND (week_earned <> 0 OR owed <> 0)"))


def add_up(entries: DataFrame) -> DataFrame:
    return entries.groupBy("driver_id", "payout_date").agg(
        F.sum("week_earned").cast(MONEY).alias("week_earned"), F.sum("owed").cast(MONEY).alias("owed"))


def payout_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, root, date_partition("payout_date"))


def pay_drivers(payouts: SnapshotTable, trips: DataFrame, zones: DataFrame) -> int | None:
    """Write the payouts of all dates that ``trips`` reaches and that aren't paid yet.

    Payouts already written stay as they are.  What they paid is taken off the
    first new payout, together with records that came too late for them.
    Returns the table's new version, or None if every date is paid.
    """
    last = trips.agg(next_monday(F.max("published_at"))).first()[0]
    manifest = payouts.manifest()
    paid_until = dt.date.fromisoformat(manifest["facts"]["paid_until"]) if manifest else None
    if last is None or (paid_until and last <= paid_until):
        return None
    dues = driver_dues(trips, zones, last)
    if paid_until:
        first = F.lit(paid_until + dt.timedelta(days=7))
        settled = F.col("payout_date") < first
        nothing = F.lit(0).cast(MONEY)
        dues = dues.withColumn("week_earned", F.when(settled, nothing).otherwise(F.col("week_earned")))
        paid = payouts.read().select("driver_id", "payout_date", nothing.alias("week_earned"),
                                     (-F.col("payout")).cast(MONEY).alias("owed"))
        dues = add_up(dues.unionByName(paid).withColumn("payout_date", F.greatest("payout_date", first)))
    rows = (dues.filter("week_earned <> 0 OR owed <> 0")
            .select("driver_id", "payout_date", "week_earned",
                    (F.col("owed") - F.col("week_earned")).cast(MONEY).alias("corrections"),
                    F.col("owed").alias("payout")))
    return payouts.commit(rows, facts={"paid_until": last.isoformat()})


def weekly_driver_payouts(spark: SparkSession, base: str) -> DataFrame:
    """Pay all weeks of the trip feed into a new payout table; return the table."""
    t = Tables(spark, base)
    payouts = payout_table(spark, run_dir(spark, "driver_payouts"))
    if pay_drivers(payouts, t.trips, t.zones) is None:
        return spark.createDataFrame([], PAYOUTS)
    return payouts.read()


# Works out every payout date anew from the records published before it.
WEEKLY_DRIVER_PAYOUTS_SQL = """
WITH span AS (SELECT date_trunc('week', min(published_at))::DATE + 7 AS a,
                     date_trunc('week', max(published_at))::DATE + 7 AS b FROM trips),
dates AS (SELECT unnest(generate_series(a, b, INTERVAL 7 DAY))::DATE AS payout_date FROM span),
known AS (
  SELECT d.payout_date, t.* FROM dates d JOIN trips t ON t.published_at < d.payout_date::TIMESTAMPTZ
  QUALIFY row_number() OVER (PARTITION BY d.payout_date, t.trip_id ORDER BY t.updated_at DESC) = 1),
earned AS (
  SELECT driver_id, payout_date,
         sum((fare_amount + coalesce(tip_amount, 0) + tolls_amount)::DECIMAL(14,2)) AS total,
         coalesce(sum((fare_amount + coalesce(tip_amount, 0) + tolls_amount)::DECIMAL(14,2)) FILTER (
           pickup_ts >= (payout_date - 7)::TIMESTAMPTZ AND pickup_ts < payout_date::TIMESTAMPTZ), 0) AS week_earned
  FROM known
  WHERE trip_status = 'completed' AND driver_id IS NOT NULL AND pickup_ts IS NOT NULL
    AND dropoff_ts >= pickup_ts AND distance_km BETWEEN 0 AND 500 AND fare_amount >= 0
    AND pickup_zone IN (SELECT zone_id FROM zones)
    AND (dropoff_zone IS NULL OR dropoff_zone IN (SELECT zone_id FROM zones))
  GROUP BY ALL),
every AS (
  SELECT driver_id, payout_date, coalesce(total, 0) AS total, coalesce(week_earned, 0) AS week_earned
  FROM (SELECT DISTINCT driver_id FROM earned) CROSS JOIN dates LEFT JOIN earned USING (driver_id, payout_date)),
paid AS (
  SELECT driver_id, payout_date, week_earned,
         total - lag(total, 1, 0) OVER (PARTITION BY driver_id ORDER BY payout_date) AS payout
  FROM every)
SELECT driver_id, payout_date, week_earned, payout - week_earned AS corrections, payout
FROM paid WHERE week_earned <> 0 OR payout <> week_earned
"""
