"""Time-based joins and interval arithmetic that Spark has no operator for.

* ``asof_join``: for each left row, the latest right row of the same key at
  or before the left time.  It is solved inside (key, day) groups first, and
  only left rows without a same-day match fall back to a per-day summary of
  the right side, so no group ever holds all rows of a hot key.
* ``interval_bucket_join``: points against [start, end] intervals of the
  same key, by exploding intervals into the fixed time buckets they cover
  and equi-joining on (key, bucket) before the exact range filter; Spark
  never falls back to a nested-loop join.
* ``overlapping_pairs``: pairs of intervals of one key that overlap.
* ``totals_before``: sums over all earlier rows of a key.
* ``merge_intervals``: union of possibly overlapping intervals per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              right_order: list[str], right_payload: list[str],
              out: str = "match") -> DataFrame:
    """Attach to each left row the latest right row with right_ts <= left_ts.

    Right rows tied on ``right_ts`` are ordered by ``right_order`` and the
    last one wins.  The match is a struct column ``out`` holding
    ``right_ts``, ``right_order`` and ``right_payload`` (null when none).
    """
    fields = [right_ts] + [c for c in right_order if c != right_ts] + \
        [c for c in right_payload if c != right_ts and c not in right_order]
    packed = F.struct(*[F.col(c) for c in fields])
    r = right.select(F.col(key).alias("_k"), F.to_date(F.col(right_ts)).alias("_day"),
                     F.col(right_ts).alias("_t"), F.lit(0).alias("_side"), packed.alias("_r"))
    left_cols = left.columns
    l = left.select(F.col(key).alias("_k"), F.to_date(F.col(left_ts)).alias("_day"),
                    F.col(left_ts).alias("_t"), F.lit(1).alias("_side"),
                    F.lit(None).cast(r.schema["_r"].dataType).alias("_r"),
                    F.struct(*[F.col(c) for c in left_cols]).alias("_l"))
    events = r.withColumn("_l", F.lit(None).cast(l.schema["_l"].dataType)).unionByName(l)
    ties = [F.col(f"_r.{c}") for c in fields[1:]]
    in_day_w = (Window.partitionBy("_k", "_day").orderBy("_t", "_side", *ties)
                .rowsBetween(Window.unboundedPreceding, 0))
    matched = (events.withColumn("_m", F.last("_r", ignorenulls=True).over(in_day_w))
               .filter(F.col("_side") == 1))
    # Day-level fallback: the latest right row of each (key, day), searched
    # over earlier days only for left rows that found nothing on their day.
    per_day = r.groupBy("_k", "_day").agg(F.max("_r").alias("_rd"))
    needs = matched.filter(F.col("_m").isNull()).select("_k", "_day").distinct()
    day_events = (per_day.withColumn("_o", F.lit(1))
                  .unionByName(needs.withColumn("_rd", F.lit(None).cast(per_day.schema["_rd"]
                                                                        .dataType))
                               .withColumn("_o", F.lit(0))))
    day_w = (Window.partitionBy("_k").orderBy("_day", "_o")
             .rowsBetween(Window.unboundedPreceding, 0))
    fallback = (day_events.withColumn("_fb", F.last("_rd", ignorenulls=True).over(day_w))
                .filter(F.col("_o") == 0).select("_k", "_day", "_fb"))
    result = matched.join(fallback, ["_k", "_day"], "left")
    return result.select(*[F.col(f"_l.{c}").alias(c) for c in left_cols],
                         F.coalesce("_m", "_fb").alias(out))


def hour_buckets(start: Column, end: Column) -> Column:
    """Every UTC hour start from the hour of ``start`` to the hour of ``end``."""
    return F.sequence(F.date_trunc("hour", start), F.date_trunc("hour", end),
                      F.expr("INTERVAL 1 HOUR"))


def interval_bucket_join(points: DataFrame, intervals: DataFrame, key: str, point_ts: str,
                         start: str, end: str) -> DataFrame:
    """Pairs (point, interval) of the same key with start <= point_ts <= end.

    Intervals are exploded into the hour buckets they span and joined to the
    points on (key, hour); each pair meets in exactly one bucket, the one of
    the point's time, so there are no duplicates to remove.
    """
    spans = intervals.select("*", F.explode(hour_buckets(F.col(start), F.col(end)))
                             .alias("_bucket"))
    pts = points.withColumn("_bucket", F.date_trunc("hour", F.col(point_ts)))
    joined = pts.join(spans, [key, "_bucket"])
    return joined.filter((F.col(start) <= F.col(point_ts)) & (F.col(point_ts) <= F.col(end))) \
        .drop("_bucket")


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str, start: str,
                      end: str) -> DataFrame:
    """Pairs of [start, end) intervals of one key that overlap, each pair once.

    Two intervals overlap exactly when one starts inside the other, so starts
    are matched as points with the intervals of the same hour.  Returns ``key``,
    ``a`` (the smaller id), ``b``, ``overlap_start`` and ``overlap_end``.
    Intervals without a key, a start or an end, and empty ones, overlap nothing.
    """
    spans = intervals.filter(F.col(key).isNotNull() & (F.col(start) < F.col(end)))
    points = spans.select(key, F.col(id_col).alias("_id"), F.col(start).alias("_from"),
                          F.col(end).alias("_to"))
    inside = interval_bucket_join(points, spans.select(key, id_col, start, end), key, "_from",
                                  start, end)
    other, mine = F.col(id_col), F.col("_id")
    # Of two that start together, only the one with the larger id looks for the other.
    once = (F.col("_from") > F.col(start)) | (mine > other)
    return (inside.filter((F.col("_from") < F.col(end)) & (mine != other) & once)
            .select(key, F.least(mine, other).alias("a"), F.greatest(mine, other).alias("b"),
                    F.col("_from").alias("overlap_start"),
                    F.least(F.col("_to"), F.col(end)).alias("overlap_end")))


def totals_before(events: DataFrame, key: str, ts: str, sums: list[str],
                  latest: str) -> DataFrame:
    """Sum ``sums`` over the rows of the same key with a smaller ``ts``, for every row.

    The sums replace the columns (0 without earlier rows), and ``latest``
    becomes its own maximum over them.  Rows are summed within their day and
    days are summed over the key, so a key with a third of all rows is dealt
    out by its days.  Rows with equal ``ts`` don't count each other.
    """
    dated = events.withColumn("_day", F.to_date(ts))
    partials = [F.sum(c).alias(c) for c in sums] + [F.max(latest).alias(latest)]
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = dated.groupBy(key, "_day").agg(*partials).select(
        key, "_day", *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums],
        F.max(latest).over(earlier).alias("_latest"))
    within = (Window.partitionBy(key, "_day").orderBy(F.unix_micros(ts))
              .rangeBetween(Window.unboundedPreceding, -1))
    so_far = dated.withColumns({c: F.sum(c).over(within) for c in sums}
                               | {latest: F.max(latest).over(within)})
    nothing = F.lit(0)
    return (so_far.join(before, [key, "_day"])
            .withColumns({c: F.coalesce(c, nothing) + F.coalesce(f"_{c}", nothing) for c in sums}
                         | {latest: F.coalesce(latest, "_latest")})
            .drop("_day", "_latest", *[f"_{c}" for c in sums]))


def merge_intervals(df: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """Union of [start, end) intervals per key as disjoint (key, start, end) rows."""
    w = Window.partitionBy(key).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.select(key, start, end).withColumn(
        "_new", F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0))
    grouped = flagged.withColumn("_grp", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy(key, "_grp")
            .agg(F.min(start).alias(start), F.max(end).alias(end))
            .drop("_grp"))


def split_by_day(df: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Clip each [start, end) interval to the UTC days it covers, one row per day."""
    days = F.sequence(F.to_date(F.col(start)),
                      F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND")))
    pieces = df.select("*", F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp")
    return (pieces.withColumn(start, F.greatest(F.col(start), day_start))
            .withColumn(end, F.least(F.col(end), day_end)))
