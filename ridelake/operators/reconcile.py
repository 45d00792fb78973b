"""Compares two tables as bags of rows, for checking copies and migrations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_totals(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows that both tables share and that only one of them has, repeats counted.

    One row: n_shared, n_only_source and n_only_copy, the sizes of ``intersectAll``
    and of ``exceptAll`` both ways, from a single grouping of both tables.
    """
    columns = source.columns
    sided = (source.withColumns({"_a": F.lit(1), "_b": F.lit(0)})
             .unionByName(copy.select(*columns).withColumns({"_a": F.lit(0), "_b": F.lit(1)})))
    counts = sided.groupBy(*columns).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return counts.agg(total(F.least("a", "b")).alias("n_shared"),
                      total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("n_only_source"),
                      total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("n_only_copy"))


def differing_records(source: DataFrame, copy: DataFrame, keys: list[str]) -> DataFrame:
    """Records (rows of equal ``keys``) that the two tables hold differently.

    Returns the keys, n_source and n_copy (rows on each side), diff ('missing',
    'extra', 'changed' or 'count') and changed_columns, in the order of the
    source and empty unless rows changed.  Null equals null.  Rows of one record
    must be identical within each side.  Both tables are combined before the one
    shuffle, so a record with very many repeats fills no task.
    """
    rest = [c for c in source.columns if c not in keys]
    row = F.struct(*rest)
    sided = (source.select(*keys, row.alias("a"), F.lit(None).cast(source.select(row).schema[0].dataType).alias("b"))
             .unionByName(copy.select(*keys, F.lit(None).cast(source.select(row).schema[0].dataType).alias("a"),
                                      row.alias("b"))))
    records = sided.groupBy(*keys).agg(F.count("a").alias("n_source"), F.count("b").alias("n_copy"),
                                       F.max("a").alias("a"), F.max("b").alias("b"))
    differs = [~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in rest]
    both = (F.col("n_source") > 0) & (F.col("n_copy") > 0)
    changed = F.array_compact(F.array(*[F.when(both & d, F.lit(c)) for d, c in zip(differs, rest)]))
    diff = (F.when(F.col("n_copy") == 0, "missing").when(F.col("n_source") == 0, "extra")
            .when(F.size("changed_columns") > 0, "changed").otherwise("count"))
    alike = both & (F.col("n_source") == F.col("n_copy")) & ~reduce(lambda x, y: x | y, differs, F.lit(False))
    return (records.filter(~alike).withColumn("changed_columns", changed)
            .select(*keys, "n_source", "n_copy", diff.alias("diff"), "changed_columns"))
