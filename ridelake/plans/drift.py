"""How far the trip models' features have moved from their baseline, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.plans.silver import silver_trips
from ridelake.plans.trip_reports import completed, minutes_between
from ridelake.session import checkpointed, run_dir
from ridelake.sources.tables import Tables

NUMBERS = ["fare_amount", "tip_amount", "tolls_amount", "congestion_fee", "distance_km", "passenger_count", "minutes"]
LABELS = ["pickup_zone", "dropoff_zone", "payment_type"]


def value_counts(trips: DataFrame, baseline_from: str, baseline_to: str) -> DataFrame:
    """Trips per feature, week and value; the baseline's have a null ``week_start``.

    Numbers stand in ``x`` and labels in ``label``; both are null for missing values.
    """
    day = F.to_date("pickup_ts")
    in_baseline = (day >= F.lit(baseline_from)) & (day < F.lit(baseline_to))
    week = F.to_date(F.date_trunc("week", "pickup_ts"))
    later = week >= F.lit(baseline_to)
    no_x, no_label = F.lit(None).cast("double"), F.lit(None).cast("string")
    features = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"), no_label.alias("label"))
          for c in NUMBERS],
        *[F.struct(F.lit(c).alias("feature"), no_x.alias("x"), F.col(c).cast("string").alias("label"))
          for c in LABELS])
    return (trips.filter(in_baseline | later)
            .select(F.when(later, week).alias("week_start"), F.inline(features))
            .groupBy("feature", "week_start", "x", "label").agg(F.count(F.lit(1)).alias("n")))


def running_counts(counts: DataFrame, keys: list[str], n: str) -> DataFrame:
    """Adds ``n``_below, the sum of ``n`` over smaller ``x`` with the same keys.

    Counts are added up within whole units and then over the units, so no task
    has to order all values of a key.
    """
    counts = counts.withColumn("unit", F.floor("x"))
    earlier = Window.unboundedPreceding, -1
    over_units = Window.partitionBy(*keys).orderBy("unit").rowsBetween(*earlier)
    in_unit = Window.partitionBy(*keys, "unit").orderBy("x").rowsBetween(*earlier)
    none = F.lit(0).cast("long")
    units = (counts.groupBy(*keys, "unit").agg(F.sum(n).alias("in_unit"))
             .select(*keys, "unit", F.coalesce(F.sum("in_unit").over(over_units), none).alias("before")))
    return (counts.withColumn(f"{n}_below", F.coalesce(F.sum(n).over(in_unit), none))
            .join(units, [*keys, "unit"])
            .withColumn(f"{n}_below", F.col(f"{n}_below") + F.col("before")).drop("unit", "before"))


def drift_from_baseline(counts: DataFrame) -> DataFrame:
    """Per feature and week: trips, the share of missing values, and the distance from the baseline.

    The distance is the largest gap between the cumulative shares of numbers, and
    half the summed differences between the shares of labels.  Both need only
    the counts of distinct values, and the baseline only at the week's own values:
    between two of them the week's cumulative share stands still, so the gap is
    largest at one or just below the other, and labels that a week lacks
    differ by their whole share.
    """
    known = F.col("x").isNotNull() | F.col("label").isNotNull()
    weeks = (counts.filter("week_start IS NOT NULL").groupBy("feature", "week_start")
             .agg(F.sum("n").alias("n_trips"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n_week")))
    n_base = (counts.filter(F.col("week_start").isNull() & known).groupBy("feature")
              .agg(F.sum("n").alias("n_base")))
    totals = weeks.join(n_base, "feature", "left")
    keys = ["feature", "week_start"]
    both = totals.filter("n_week > 0 AND n_base > 0").select(*keys, "n_week", "n_base")

    def sides(value: str) -> tuple[DataFrame, DataFrame]:
        """Counts ``w`` of each week's values, and ``b`` in the baseline of every value of any week."""
        rows = counts.filter(F.col(value).isNotNull())
        in_baseline = F.when(F.col("week_start").isNull(), F.col("n")).otherwise(0)
        return (rows.filter("week_start IS NOT NULL").select(*keys, value, F.col("n").alias("w")),
                rows.groupBy("feature", value).agg(F.sum(in_baseline).alias("b")))

    def gap(w, b):
        return F.abs(w / F.col("n_week") - b / F.col("n_base"))

    week, base = sides("x")
    w, b, w_below, b_below = map(F.col, ("w", "b", "w_below", "b_below"))
    numbers = (running_counts(week, keys, "w").join(running_counts(base, ["feature"], "b"), ["feature", "x"])
               .join(both, keys).groupBy(*keys)
               .agg(F.max(F.greatest(gap(w_below, b_below), gap(w_below + w, b_below + b))).alias("drift")))
    week, base = sides("label")
    lacking = (F.first("n_base") - F.sum("b")) / F.first("n_base")
    labels = (week.join(base, ["feature", "label"]).join(both, keys)
              .groupBy(*keys).agg(((F.sum(gap(w, b)) + lacking) / 2).alias("drift")))
    return (totals.join(numbers.unionByName(labels), keys, "left")
            .select("feature", "week_start", "n_trips",
                    ((F.col("n_trips") - F.col("n_week")) / F.col("n_trips")).alias("null_share"), "drift"))


def trip_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Write the drift of each feature from January 2026, for every week since; return it."""
    t = Tables(spark, base)
    columns = ["pickup_ts", "dropoff_ts", *[c for c in NUMBERS if c != "minutes"], *LABELS]
    trips = completed(silver_trips(t.trips, t.zones, columns)).withColumn(
        "minutes", minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")))
    path = f"{run_dir(spark, 'feature_drift')}/drift"
    drift_from_baseline(checkpointed(value_counts(trips, "2026-01-01", "2026-02-01"))).write.parquet(path)
    return spark.read.parquet(path)
