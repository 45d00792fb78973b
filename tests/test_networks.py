import duckdb
import numpy as np

from ridelake.plans import networks as nw


def test_pagerank_brute_force(spark, sf01):
    zones = [r[0] for r in duckdb.sql(f"SELECT zone_id FROM '{sf01}/zones.parquet' "
                                      f"ORDER BY 1").fetchall()]
    edges = duckdb.sql(f"""
        WITH cur AS (SELECT * FROM '{sf01}/trips.parquet'
                     QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC) = 1)
        SELECT pickup_zone, dropoff_zone, count(*) FROM cur
        WHERE trip_status = 'completed' AND pickup_zone <> dropoff_zone
          AND pickup_zone IN (SELECT zone_id FROM '{sf01}/zones.parquet')
          AND dropoff_zone IN (SELECT zone_id FROM '{sf01}/zones.parquet')
        GROUP BY 1, 2""").fetchall()
    n = len(zones)
    idx = {z: i for i, z in enumerate(zones)}
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[a], idx[b]] = w
    out = m.sum(axis=1)
    pr = np.full(n, 1 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += pr[i] * m[i] / out[i]
        pr = 0.15 / n + 0.85 * (flow + pr[out == 0].sum() / n)
    got = {r.zone_id: r for r in nw.zone_flow_pagerank(spark, sf01).collect()}
    assert set(got) == set(zones)
    assert abs(sum(r.pagerank for r in got.values()) - 1) < 1e-9
    for z in zones:
        assert abs(got[z].pagerank - pr[idx[z]]) < 1e-9
        assert got[z].out_weight == int(out[idx[z]])
        assert got[z].in_weight == int(m[:, idx[z]].sum())


def test_pagerank_with_ends_and_lone_nodes(spark):
    """A chain into a node without outgoing edges, beside a node without any edge."""
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 5), (4, 1, 2)]
    rank = np.full(5, 0.2)
    for _ in range(1000):
        flow = np.zeros(5)
        for a, b, w in edges:
            flow[b - 1] += rank[a - 1] * w / sum(x[2] for x in edges if x[0] == a)
        rank = 0.03 + 0.85 * (flow + (rank[2] + rank[4]) / 5)
    got = nw.pagerank(spark.createDataFrame([(i,) for i in range(1, 6)], "node int"),
                      spark.createDataFrame(edges, "a int, b int, w long")).collect()
    assert np.allclose([r.rank for r in sorted(got)], rank, atol=1e-12)


def test_kmeans_brute_force(spark, sf01):
    pts = np.array(duckdb.sql(f"SELECT lat, lon FROM (SELECT DISTINCT ON (ping_id) * FROM "
                              f"'{sf01}/pings.parquet') WHERE trip_id IS NULL").fetchall())
    c = np.array(duckdb.sql(f"SELECT center_lat, center_lon FROM '{sf01}/zones.parquet' "
                            f"WHERE zone_id BETWEEN 1 AND 12 ORDER BY zone_id").fetchall())
    assign = None
    while True:
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(12):
            if (assign == j).any():
                c[j] = pts[assign == j].mean(axis=0)
    got = sorted(nw.ping_hotspot_kmeans(spark, sf01).collect())
    assert len(got) == 12
    for r in got:
        j = r.cluster_id
        assert r.n_points == int((assign == j).sum())
        assert abs(r.center_lat - c[j, 0]) < 1e-9 and abs(r.center_lon - c[j, 1]) < 1e-9
        sse = ((pts[assign == j] - c[j]) ** 2).sum()
        assert abs(r.sse - sse) < 1e-9 * max(1, sse)
