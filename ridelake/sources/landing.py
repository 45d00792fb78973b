"""Landing-zone ingestion: bronze loads and multi-format round trips.

Bronze keeps every landed record as it arrived (duplicates and bad values
included), read with the declared schema and tagged with a row hash, so
later layers can deduplicate and audit without going back to the files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import run_dir, use_utc
from ridelake.sources.snapshots import _FS
from ridelake.sources.tables import (SCHEMAS, TRIP_COLUMNS, column_names, read_table,
                                     table_path)

MICROS_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def row_hash(columns: list[str]) -> Column:
    """SHA-256 over a canonical, unambiguous encoding of the columns.

    Each value is written as ``<length>:<text>`` and a null as ``-``, so no
    two different rows share an encoding (timestamps keep microseconds).
    """
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text),
                                F.lit("-")))
    return F.sha2(F.concat_ws("|", *parts), 256)


def ingest_trip_files(spark: SparkSession, files: list[str], bronze_dir: str) -> DataFrame:
    """Append landed trip files to the bronze table, skipping files already loaded.

    Files are read with the declared trips schema: a column missing from
    older files (``congestion_fee``) reads as null.  Each load writes its
    rows under a folder named after the exact set of new files, then
    records the files as loaded.  Only recorded loads belong to the table, so
    a load that failed in between adds nothing, whatever the next one holds.
    """
    use_utc(spark)
    fs = _FS(spark, bronze_dir)
    log_dir = f"{bronze_dir}/_loaded"
    loaded = set()
    if fs.list_names(log_dir):
        loaded = {r.file for r in spark.read.parquet(log_dir).select("file").collect()}
    new = sorted(f for f in files if f not in loaded)
    if new:
        load_id = hashlib.sha256("\n".join(new).encode()).hexdigest()[:16]
        rows = (spark.read.schema(SCHEMAS["trips"]).parquet(*new)
                .withColumn("bronze_row_hash", row_hash(TRIP_COLUMNS))
                .withColumn("landed_file", F.col("_metadata.file_path"))
                .withColumn("ingested_at", F.current_timestamp()))
        rows.write.mode("overwrite").parquet(f"{bronze_dir}/data/load={load_id}")
        (spark.createDataFrame([(f, load_id) for f in new], "file string, load_id string")
         .write.mode("append").parquet(log_dir))
    return read_bronze(spark, bronze_dir)


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows of all recorded loads."""
    loads = spark.read.parquet(f"{bronze_dir}/_loaded").select(F.col("load_id").alias("load")).distinct()
    rows = spark.read.schema(f"{SCHEMAS['trips']}, bronze_row_hash string, load string").parquet(f"{bronze_dir}/data")
    return rows.join(loads, "load", "left_semi").select(*TRIP_COLUMNS, "bronze_row_hash")


def trips_bronze_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Land the trip files of ``base`` into a fresh bronze table and return it."""
    return ingest_trip_files(spark, [table_path(base, "trips")], run_dir(spark, "trips_bronze"))


FORMATS = ["parquet", "json", "csv"]
# CSV trims leading and trailing spaces by default and writes null and the
# empty string alike; landed text keeps its spaces, and nulls are written as
# the \N marker so an empty string reads back as an empty string.
CSV_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                   "nullValue": "\\N"}


def write_format(df: DataFrame, fmt: str, path: str, partition_col: str) -> None:
    writer = df.write.mode("overwrite").partitionBy(partition_col)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.option("timestampFormat", MICROS_TS).option("ignoreNullFields", "true").json(path)
    else:
        (writer.option("header", "true").option("timestampFormat", MICROS_TS)
         .option("escape", '"').options(**CSV_KEEP_SPACES).csv(path))


def read_format(spark: SparkSession, fmt: str, path: str, ddl: str) -> DataFrame:
    reader = spark.read.schema(ddl)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("timestampFormat", MICROS_TS).json(path)
    return (reader.option("header", "true").option("timestampFormat", MICROS_TS)
            .option("escape", '"').option("multiLine", "true").options(**CSV_KEEP_SPACES)
            .csv(path))


def roundtrip_frames(spark: SparkSession, trips: DataFrame, out_dir: str) -> dict:
    """Write trips partitioned by publish date in each format; read each back."""
    dated = trips.withColumn("publish_date", F.to_date("published_at"))
    ddl = SCHEMAS["trips"] + ", publish_date date"
    out = {}
    for fmt in FORMATS:
        path = f"{out_dir}/{fmt}"
        write_format(dated, fmt, path, "publish_date")
        out[fmt] = read_format(spark, fmt, path, ddl).select(*column_names("trips"))
    return out


def trips_format_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Row counts per (format, trip_id, updated_at) after a write/read round trip."""
    frames = roundtrip_frames(spark, read_table(spark, base, "trips"),
                              run_dir(spark, "trips_formats"))
    counted = None
    for fmt, df in frames.items():
        part = (df.groupBy("trip_id", "updated_at").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(fmt).alias("format"), "trip_id", "updated_at", "n_rows"))
        counted = part if counted is None else counted.unionByName(part)
    return counted


TRIPS_FORMAT_ROUNDTRIP_SQL = """
SELECT f.format, trip_id, updated_at, count(*) AS n_rows
FROM trips, (VALUES ('parquet'), ('json'), ('csv')) f(format)
GROUP BY 1, 2, 3
"""
