"""A join that copes with very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import checkpointed

# Keys with over one in so many rows are frequent, so there are fewer frequent keys than this.
FREQUENT = 10_000


def join_by_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that has one row per ``key``.

    Rows of frequent keys stay where they are, and the few rows of ``table`` that
    they need go to all tasks; only the other rows are shuffled.  So no task gets
    a key with a third of all rows.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    frequent = F.broadcast(checkpointed(counts.filter(F.col("count") * FREQUENT > total).select(key)))
    near = rows.join(F.broadcast(table.join(frequent, key, "left_semi")), key)
    return near.unionByName(rows.join(frequent, key, "left_anti").join(table, key))
