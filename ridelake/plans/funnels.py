"""Conversion funnels over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.joins import join_by_key
from ridelake.session import checkpointed
from ridelake.sources.tables import Tables

STEPS = ["view", "click", "purchase"]


def funnel_times(events: DataFrame, first: str, steps: list[str], within: str) -> DataFrame:
    """When each user first did ``first`` and then, in this order, each of ``steps``.

    Taking the earliest fitting event at every step finds a whole sequence
    wherever there is one.  Each step must come strictly later than the one
    before it and at most ``within`` after the first.  Returns user_id and one
    column per step, null from the first missing one on.  Rows without a time,
    user or type are ignored.
    """
    known = events.select("ts", "user_id", "event_type").na.drop()
    reached = checkpointed(known.filter(F.col("event_type") == first)
                           .groupBy("user_id").agg(F.min("ts").alias(first)))
    found, before = reached, first
    for step in steps:
        happened = known.filter(F.col("event_type") == step).select("ts", "user_id")
        in_time = ((F.col("ts") > F.col(before))
                   & (F.col("ts") <= F.col(first) + F.expr(f"INTERVAL {within}")))
        reached = checkpointed(join_by_key(happened, reached, "user_id").filter(in_time)
                               .groupBy("user_id").agg(F.first(first).alias(first), F.min("ts").alias(step)))
        found = found.join(reached.select("user_id", step), "user_id", "left")
        before = step
    return found


def user_conversion_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Of the users who signed up on each date, how many viewed, clicked and purchased within a week."""
    reached = funnel_times(Tables(spark, base).events, "signup", STEPS, "168 HOURS")
    return (reached.groupBy(F.to_date("signup").alias("signup_date"))
            .agg(F.count("*").alias("n_signups"), F.count("view").alias("n_viewed"),
                 F.count("click").alias("n_clicked"), F.count("purchase").alias("n_purchased"))
            .withColumn("conversion", F.col("n_purchased") / F.col("n_signups")))


USER_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT ts, user_id, event_type FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
s AS (SELECT user_id, min(ts) AS start FROM e WHERE event_type = 'signup' GROUP BY user_id),
later AS (SELECT e.* FROM e JOIN s USING (user_id) WHERE ts > start AND ts <= start + INTERVAL 168 HOUR),
viewed AS (SELECT DISTINCT user_id FROM later WHERE event_type = 'view'),
clicked AS (SELECT DISTINCT v.user_id FROM later v JOIN later c ON v.user_id = c.user_id AND c.ts > v.ts
            WHERE v.event_type = 'view' AND c.event_type = 'click'),
purchased AS (SELECT DISTINCT v.user_id FROM later v JOIN later c ON v.user_id = c.user_id AND c.ts > v.ts
              JOIN later p ON p.user_id = c.user_id AND p.ts > c.ts
              WHERE v.event_type = 'view' AND c.event_type = 'click' AND p.event_type = 'purchase')
SELECT start::DATE AS signup_date, count(*) AS n_signups,
       count(*) FILTER (user_id IN (SELECT user_id FROM viewed)) AS n_viewed,
       count(*) FILTER (user_id IN (SELECT user_id FROM clicked)) AS n_clicked,
       count(*) FILTER (user_id IN (SELECT user_id FROM purchased)) AS n_purchased,
       count(*) FILTER (user_id IN (SELECT user_id FROM purchased)) / count(*) AS conversion
FROM s GROUP BY 1
"""
