"""Approximate answers with stated error: distinct counts, quantiles, heavy hitters, samples.

These jobs trade exactness for bounded memory and a single pass: sketches
are built per partition and merged, so their cost does not depend on how
skewed the keys are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.plans.silver import current_trips
from ridelake.plans.trip_reports import completed
from ridelake.session import checkpointed
from ridelake.sources.tables import Tables


def approx_distinct_riders(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct riders per pickup zone and UTC day."""
    trips = Tables(spark, base).trips.filter(F.col("rider_id").isNotNull()
                                             & F.col("pickup_ts").isNotNull())
    return (trips.groupBy("pickup_zone", F.to_date("pickup_ts").alias("trip_date"))
            .agg(F.approx_count_distinct("rider_id", rsd).alias("riders_est")))


QUANTILES = [0.5, 0.9, 0.99]


def approx_fare_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quantiles per borough (rank error about n / accuracy)."""
    t = Tables(spark, base)
    fares = (completed(current_trips(t.trips.select("trip_id", "updated_at", "trip_status",
                                                    "pickup_zone", "fare_amount")))
             .filter(F.col("fare_amount") >= 0))
    zones = t.zones.select(F.col("zone_id").alias("pickup_zone"), "borough")
    agg = (fares.join(zones, "pickup_zone").groupBy("borough")
           .agg(F.percentile_approx("fare_amount", QUANTILES, accuracy).alias("v")))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v"))
    return (agg.select("borough", F.explode(pairs).alias("p"))
            .select("borough", F.col("p.q").cast("double").alias("q"),
                    F.col("p.v").alias("fare_q")))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted exactly and merged into the summary; when
    more than ``k`` counters remain, the (k+1)-th largest count is
    subtracted from all and non-positive counters are dropped.  The
    partition's row count is emitted with a null key.
    """
    def summarize(batches):
        counts: dict = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for key, n in pdf["key"].value_counts().items():
                counts[key] = counts.get(key, 0) + int(n)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {key: n - cut for key, n in counts.items() if n > cut}
        rows = [(key, n) for key, n in counts.items()] + [(None, total)]
        yield pd.DataFrame(rows, columns=["key", "n"]).astype({"n": "int64"})
    return summarize


def heavy_hitters(keys: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Keys occurring in at least ``support`` of the rows, with estimated counts.

    Misra-Gries summaries with k counters undercount by at most N / (k + 1)
    (also after merging), so k is chosen for half the allowed ``error``;
    keys are reported when their estimate reaches ``support - error / 2``,
    which keeps every key above ``support`` and no key below
    ``support - error``.
    """
    k = int(2 / error)
    parts = keys.select(F.col("key").cast("long")).mapInPandas(_misra_gries(k),
                                                               "key long, n long")
    # The merged summaries (at most k rows per partition) are materialized,
    # so the rows are read once and the steps below touch only the summary.
    merged = checkpointed(parts.groupBy("key").agg(F.sum("n").alias("n")))
    total = merged.filter(F.col("key").isNull()).first()
    n_rows = int(total.n) if total is not None else 0
    counters = merged.filter(F.col("key").isNotNull())
    cut_row = counters.orderBy(F.col("n").desc()).offset(k).limit(1).first()
    cut = int(cut_row.n) if cut_row is not None else 0
    threshold = (support - error / 2) * n_rows
    return (counters.withColumn("est_count", F.col("n") - F.lit(cut))
            .filter((F.col("est_count") > 0) & (F.col("est_count") >= threshold))
            .select(F.col("key").alias("rider_id"), "est_count"))


def top_riders_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Riders with the most trip rows, found in one pass with bounded memory."""
    trips = Tables(spark, base).trips.filter(F.col("rider_id").isNotNull())
    return heavy_hitters(trips.select(F.col("rider_id").alias("key")))


def uniform_hash(col: str, seed: int) -> F.Column:
    """A reproducible pseudo-random number in [0, 1) derived from a key."""
    h = F.xxhash64(F.col(col), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return h.cast("double") / float(1 << 53)


def stratified_sample(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible per-trip draws with probability ``fraction``, kept within 3 sigma per zone.

    Every trip gets a hash-derived uniform draw u; a trip is chosen when
    u < fraction.  The number chosen in a zone is then held inside
    [fraction*N - 3*sqrt(fraction*N), fraction*N + 3*sqrt(fraction*N) + 1]
    and at least 1, by taking the zone's lowest draws: the rare zone that
    drew too many or too few is trimmed or topped up, and a zone with no
    draw gets its lowest one.  Only trips with u below three times the
    fraction are ever ranked, so no zone is ranked whole.
    """
    drawn = current.withColumn("_u", uniform_hash("trip_id", seed))
    per_zone = (drawn.groupBy("pickup_zone")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count(F.when(F.col("_u") < fraction, 1)).alias("_k"),
                     F.min(F.struct("_u", "trip_id", "updated_at", "fare_amount")).alias("_m")))
    mean = F.col("_n") * fraction
    low = F.greatest(F.lit(1), F.ceil(mean - 3 * F.sqrt(mean)))
    high = F.floor(mean + 3 * F.sqrt(mean) + 1)
    targets = per_zone.select("pickup_zone", "_m",
                              F.least(F.greatest(F.col("_k"), low), high).alias("_target"))
    pool = drawn.filter(F.col("_u") < 3 * fraction)
    ranked = pool.withColumn("_rank", F.row_number().over(
        Window.partitionBy("pickup_zone").orderBy("_u", "trip_id")))
    picked = (ranked.join(targets.select("pickup_zone", "_target"), "pickup_zone")
              .filter(F.col("_rank") <= F.col("_target"))
              .select("trip_id", "pickup_zone", "updated_at", "fare_amount"))
    pooled_zones = pool.select("pickup_zone").distinct()
    fallback = (targets.join(pooled_zones, "pickup_zone", "left_anti")
                .select(F.col("_m.trip_id").alias("trip_id"), "pickup_zone",
                        F.col("_m.updated_at").alias("updated_at"),
                        F.col("_m.fare_amount").alias("fare_amount")))
    return picked.unionByName(fallback)


def stratified_trip_sample(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of current trips in every pickup zone."""
    cur = current_trips(Tables(spark, base).trips.select("trip_id", "updated_at",
                                                         "pickup_zone", "fare_amount"))
    return stratified_sample(cur, 0.01, seed)
