"""Declared schemas of the landed tables and readers for them.

Tables are read with their declared schema rather than an inferred one, so a
file that drifts (a missing column, a changed type) fails loudly or, for
columns added later such as ``congestion_fee``, reads as null.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import use_utc

SCHEMAS = {
    "zones": "zone_id int, borough string, zone_name string, service_zone string, "
             "center_lat double, center_lon double",
    "tariffs": "tariff_id int, zone_id int, effective_from timestamp, base_fare double, "
               "per_km double, per_minute double, min_fare double, airport_fee double",
    "drivers": "driver_id bigint, license_no string, full_name string, email string, "
               "phone string, home_zone int, vehicle_type string, joined_at timestamp, "
               "rating double, status string",
    "driver_updates": "change_id bigint, driver_id bigint, op string, changed_at timestamp, "
                      "vehicle_type string, home_zone int, rating double, status string",
    "riders": "rider_id bigint, full_name string, email string, phone string, "
              "signup_ts timestamp, home_zone int, referred_by bigint, "
              "erasure_requested_at timestamp",
    "trips": "trip_id bigint, updated_at timestamp, driver_id bigint, rider_id bigint, "
             "pickup_ts timestamp, dropoff_ts timestamp, pickup_zone int, dropoff_zone int, "
             "passenger_count int, distance_km double, fare_amount double, tip_amount double, "
             "tolls_amount double, congestion_fee double, payment_type string, "
             "trip_status string, published_at timestamp, source_file string",
    "pings": "ping_id bigint, driver_id bigint, trip_id bigint, event_ts timestamp, "
             "arrival_ts timestamp, lat double, lon double, speed_kmh double, payload string",
    "payments": "payment_id bigint, trip_id bigint, paid_at timestamp, amount decimal(12,2), "
                "currency string, method string, pay_status string, card_hash string, "
                "chargeback int",
    "feedback": "feedback_id bigint, trip_id bigint, rider_id bigint, submitted_at timestamp, "
                "stars int, comment string, lang string",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                "c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
            "p_retailprice double",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
              "value double, props string",
}


def column_names(name: str) -> list[str]:
    """Column names of a declared table, in schema order."""
    fields = re.split(r",\s*(?![^()]*\))", SCHEMAS[name])
    return [f.strip().split(" ")[0] for f in fields]


TRIP_COLUMNS = column_names("trips")
PING_COLUMNS = column_names("pings")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table from ``base`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).trips`` reads ``base/trips.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
