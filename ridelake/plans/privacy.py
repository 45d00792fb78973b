"""Finds where the lake holds personal contact details."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import Tables

SCANNED_TABLES = ["zones", "drivers", "driver_updates", "riders", "trips", "pings", "payments", "feedback"]
# Java regular expressions for a value that contains an address or a number.  One character
# before the @ is enough, so that long unbroken text is read once.
EMAIL = r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]++\.[A-Za-z]{2}"
PHONE = (r"(?<![A-Za-z0-9])(?:\+99 555 [0-9]{3} [0-9]{4}|\(555\) [0-9]{3}-[0-9]{4}|555[0-9]{7})"
         r"(?![A-Za-z0-9])")


def scan_text_columns(table: DataFrame, name: str) -> DataFrame:
    """Filled rows, and rows with an e-mail address or a phone number, of each string column.

    All columns are counted in one pass, and only string columns are read.
    """
    columns = [c for c, kind in table.dtypes if kind == "string"]
    counts = table.agg(*[F.struct(F.count(c).alias("n_filled"), F.count_if(F.col(c).rlike(EMAIL)).alias("n_email"),
                                  F.count_if(F.col(c).rlike(PHONE)).alias("n_phone")).alias(c) for c in columns])
    found = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), f"`{c}`.*")
             for c in columns]
    return counts.select(F.inline(F.array(*found)))


def pii_column_scan(spark: SparkSession, base: str) -> DataFrame:
    """E-mail addresses and phone numbers found in every string column of the landed tables."""
    t = Tables(spark, base)
    return reduce(DataFrame.unionByName, [scan_text_columns(getattr(t, name), name) for name in SCANNED_TABLES])
