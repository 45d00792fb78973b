"""Pick one row per key: the newest version, or one copy of repeated rows.

Both are hash aggregations, so Spark combines rows map-side before the
shuffle: a key that holds a third of the rows still reaches the reducer as
one partial row per input partition, never as one unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per ``keys``, keep the row with the largest ``order`` columns.

    Rows that tie on ``keys`` and ``order`` must be copies of each other; the
    result then does not depend on which one is kept.  Implemented as
    ``max(struct(order..., rest...))`` so it aggregates partially before the
    shuffle instead of sorting whole groups.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_latest")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}") for c in df.columns])


def null_safe_differs(cols: list[str], left: str = "a", right: str = "b") -> Column:
    """True when any of ``cols`` differs between two aliased sides (null equals null)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond
