"""Shared rides against a walk through all trips in order."""

import datetime as dt
import random

import pytest

from ridelake.plans.ride_sharing import shared_ride_plan, shared_rides
from tests.conftest import duck_run
from tests.test_models import SILVER


def walked(trips):
    """``trips`` are (route, pickup in microseconds, trip_id, seats)."""
    rides, last = [], {}
    for route, at, trip, seats in sorted(trips):
        ride = last.get(route)
        if ride is None or at - ride[0][0] > 600_000_000 or sum(r[2] for r in ride) + seats > 4:
            ride = last[route] = []
            rides.append(ride)
        ride.append((at, trip, seats))
    return {(trip, ride[0][1], i + 1, len(ride), sum(r[2] for r in ride))
            for ride in rides for i, (_, trip, _) in enumerate(ride)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_walk(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duck_run(f"""SELECT pickup_zone, borough, epoch_us(pickup_ts) AS at, trip_id,
                               greatest(coalesce(passenger_count, 1), 1) AS seats
                        FROM ({SILVER.format(d=base)}) JOIN zones ON zone_id = dropoff_zone""", base)
    want = walked([((r.pickup_zone, r.borough), r.at, r.trip_id, r.seats) for r in rows.itertuples()])
    got = [tuple(r) for r in shared_ride_plan(spark, base).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_busy_route_across_hours(spark):
    """Made-up trips every few seconds over four hours, with ties, large groups and quiet spells."""
    rng, start = random.Random(5), dt.datetime(2026, 1, 31, 22)
    rows = [("a" if i % 3 else None, 1, start + dt.timedelta(seconds=rng.randrange(0, 14400, 40)), i,
             rng.choice([1, 1, 1, 2, 3, 4, 6])) for i in range(900)]
    rows += [("b", 1, start + dt.timedelta(minutes=m), 1000 + m, 1) for m in (55, 59, 60, 61, 65, 66, 119, 180)]
    trips = spark.createDataFrame(rows, "borough string, pickup_zone int, pickup_ts timestamp, trip_id long, seats int")
    epoch = dt.datetime(1970, 1, 1)
    want = walked([(str(b), (at - epoch) // dt.timedelta(microseconds=1), trip, seats) for b, _, at, trip, seats in rows])
    assert {tuple(r) for r in shared_rides(trips).collect()} == want
