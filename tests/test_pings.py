import json
import math
import re

import duckdb
import numpy as np
from pyspark.sql import functions as F
import pytest

from ridelake.functions.geo import GEOHASH_ALPHABET
from tests.conftest import duck_run


def _geohash(lat, lon, n=7):
    lat_r, lon_r, bits, out = [-90.0, 90.0], [-180.0, 180.0], 0, ""
    for i in range(5 * n):
        rng, v = (lon_r, lon) if i % 2 == 0 else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        bit = 1 if v >= mid else 0
        if bit:
            rng[0] = mid
        else:
            rng[1] = mid
        bits = bits * 2 + bit
        if i % 5 == 4:
            out += GEOHASH_ALPHABET[bits]
            bits = 0
    return out


def _parse(payload):
    out = dict(valid_json=False, battery=None, app=None, acc=None, net=None, has_diag=False,
               n_sensors=None)
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return out
    out["valid_json"] = True
    b = obj.get("battery")
    if isinstance(b, (int, float)) and not isinstance(b, bool):
        out["battery"] = float(b)
    elif isinstance(b, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", b):
        out["battery"] = float(b)
    for k in ("app", "net"):
        out[k] = obj.get(k) if isinstance(obj.get(k), str) else None
    a = obj.get("acc")
    out["acc"] = float(a) if isinstance(a, (int, float)) and not isinstance(a, bool) else None
    d = obj.get("diag")
    out["has_diag"] = isinstance(d, dict)
    if isinstance(d, dict) and isinstance(d.get("sensors"), list):
        out["n_sensors"] = len(d["sensors"])
    return out


def test_asof_join_falls_back_to_earlier_days(spark):
    from pyspark.sql import functions as F
    from ridelake.operators.temporal import asof_join
    # Made-up rows: key 1 has pings on two days; key 2 has none before its trip.
    left = spark.createDataFrame(
        [(1, 1, "2026-01-02 08:00:00"), (2, 1, "2026-01-01 10:00:00"),
         (3, 2, "2026-01-05 00:00:00"), (4, 1, "2026-01-01 09:00:00")],
        "trip_id long, k long, ts string").withColumn("ts", F.col("ts").cast("timestamp"))
    right = spark.createDataFrame(
        [(10, 1, "2026-01-01 09:00:00"), (11, 1, "2026-01-01 09:00:00"),
         (12, 1, "2026-01-02 09:00:00"), (13, 2, "2026-01-06 00:00:00")],
        "ping_id long, k long, ets string").withColumn("ets", F.col("ets").cast("timestamp"))
    got = {r.trip_id: (r.m.ping_id if r.m else None)
           for r in asof_join(left, right, "k", "ts", "ets", ["ping_id"], [], out="m").collect()}
    assert got == {1: 11, 2: 11, 3: None, 4: 11}


def test_geohash_on_cell_edges(spark):
    # Made-up coordinates on and next to cell boundaries, the poles and the date line.
    step_lon, step_lat = 360 / 2 ** 18, 180 / 2 ** 17
    pts = [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (45.0, 45.0),
           (step_lat * 3 - 90, step_lon * 5 - 180), (57.64911, 10.40744),
           (float(np.nextafter(step_lat * 3 - 90, -100)), float(np.nextafter(step_lon * 5 - 180, -200))),
           (51.2, 4.4)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    from ridelake.functions.geo import geohash
    got = [r.g for r in df.select(geohash(F.col("lat"), F.col("lon")).alias("g")).collect()]
    assert got == [_geohash(a, b) for a, b in pts]
