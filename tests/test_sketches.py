import math

import duckdb

from ridelake.plans import sketches as sk


def test_approx_distinct_within_error(spark, sf01):
    exact = {(z, d): e for z, d, e in duckdb.sql(f"""
        SELECT pickup_zone, CAST(pickup_ts AS DATE), count(DISTINCT rider_id)
        FROM '{sf01}/trips.parquet' WHERE rider_id IS NOT NULL AND pickup_ts IS NOT NULL
        GROUP BY 1, 2""").fetchall()}
    got = {(r.pickup_zone, r.trip_date): r.riders_est
           for r in sk.approx_distinct_riders(spark, sf01).collect()}
    assert set(got) == set(exact)
    tight = sum(abs(got[k] - e) <= max(2, 0.05 * e) for k, e in exact.items())
    assert tight >= 0.95 * len(exact)
    assert all(abs(got[k] - e) <= max(5, 0.15 * e) for k, e in exact.items())


def test_fare_quantiles_rank_error(spark, sf01):
    rows = duckdb.sql(f"""
        WITH cur AS (SELECT * FROM '{sf01}/trips.parquet'
                     QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
        SELECT z.borough, fare_amount FROM cur JOIN '{sf01}/zones.parquet' z
          ON z.zone_id = cur.pickup_zone
        WHERE trip_status = 'completed' AND fare_amount >= 0""").fetchall()
    fares = {}
    for b, f in rows:
        fares.setdefault(b, []).append(f)
    got = sk.approx_fare_quantiles(spark, sf01).collect()
    assert len(got) == 3 * len(fares)
    for r in got:
        xs = sorted(fares[r.borough])
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.fare_q]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf01):
    counts = dict(duckdb.sql(f"SELECT rider_id, count(*) FROM '{sf01}/trips.parquet' "
                             f"WHERE rider_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.rider_id: r.est_count for r in sk.top_riders_heavy_hitters(spark, sf01).collect()}
    assert all(r in got for r, f in counts.items() if f >= 0.001 * n)
    assert all(counts[r] >= 0.0005 * n for r in got)
    assert all(abs(e - counts[r]) <= 0.0005 * n for r, e in got.items())


def test_heavy_hitters_with_one_hot_key(spark):
    # Made-up keys: one key holds a third of the rows, the rest are spread out.
    keys = [(1,)] * 30000 + [(i,) for i in range(2, 60002)]
    df = spark.createDataFrame(keys, "key long").repartition(8)
    got = {r.rider_id: r.est_count for r in sk.heavy_hitters(df).collect()}
    assert set(got) == {1} and abs(got[1] - 30000) <= 0.0005 * len(keys)


def test_stratified_sample_bounds_and_reproducible(spark, sf01):
    pop = dict(duckdb.sql(f"""
        SELECT pickup_zone, count(*) FROM (SELECT DISTINCT trip_id, pickup_zone FROM (
          SELECT * FROM '{sf01}/trips.parquet'
          QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1))
        GROUP BY 1""").fetchall())
    a = sk.stratified_trip_sample(spark, sf01).collect()
    b = sk.stratified_trip_sample(spark, sf01).collect()
    assert sorted(a) == sorted(b)
    assert len({r.trip_id for r in a}) == len(a)
    per = {}
    for r in a:
        per[r.pickup_zone] = per.get(r.pickup_zone, 0) + 1
    assert set(per) == set(pop)
    for z, n_z in pop.items():
        m = 0.01 * n_z
        assert 1 <= per[z] <= m + 3 * math.sqrt(m) + 1
        assert per[z] >= m - 3 * math.sqrt(m)
