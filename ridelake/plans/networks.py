"""Zone flow ranking and idle-driver hotspot clustering.

Both iterate to a fixed point: PageRank joins ranks with the edges of the zone
graph in every round, k-means moves k centers that travel with each pass over
the points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.silver import current_trips
from ridelake.plans.trip_reports import completed
from ridelake.session import checkpointed
from ridelake.sources.tables import Tables

ROUNDS_PER_CHECKPOINT = 5


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Weighted edges (a, b, w): completed current trips between distinct known zones."""
    cur = completed(current_trips(trips.select("trip_id", "updated_at", "trip_status",
                                               "pickup_zone", "dropoff_zone")))
    ids = zones.select("zone_id")
    return (cur.filter(F.col("pickup_zone") != F.col("dropoff_zone"))
            .join(ids.withColumnRenamed("zone_id", "pickup_zone"), "pickup_zone", "left_semi")
            .join(ids.withColumnRenamed("zone_id", "dropoff_zone"), "dropoff_zone", "left_semi")
            .groupBy(F.col("pickup_zone").alias("a"), F.col("dropoff_zone").alias("b"))
            .agg(F.count(F.lit(1)).alias("w")))


def pagerank(nodes: DataFrame, flows: DataFrame, damping: float = 0.85,
             precision: float = 1e-11) -> DataFrame:
    """PageRank of ``nodes`` (column ``node``) over weighted edges ``flows`` (a, b, w).

    Each round is a join of the edges with the ranks and a grouped sum, so the
    graph stays distributed; ranks are checkpointed every few rounds, until none
    changes by more than ``precision`` of itself.  Every node gives itself 1 and
    passes on ``damping`` of its rank along its edges.  Scaling the fixed point to
    a sum of 1 spreads the rank of nodes without outgoing edges evenly over all.
    """
    out = flows.groupBy("a").agg(F.sum("w").alias("out_weight"))
    shares = checkpointed(flows.join(out, "a").select(
        F.col("a").alias("node"), "b", (F.col("w") / F.col("out_weight") * damping).alias("share")))
    own = nodes.select("node", F.lit(1.0).alias("rank"))
    # With this start the total is right from the first round on, where all nodes have edges.
    ranks = checkpointed(own.withColumn("rank", F.lit(1 / (1 - damping))))
    change = float("inf")
    while change > precision:
        before = ranks
        for _ in range(ROUNDS_PER_CHECKPOINT):
            passed = shares.join(ranks, "node").select(
                F.col("b").alias("node"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = own.unionByName(passed).groupBy("node").agg(F.sum("rank").alias("rank"))
        ranks = checkpointed(ranks)
        change = ranks.join(before.withColumnRenamed("rank", "old"), "node").agg(F.coalesce(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")), F.lit(0.0))).first()[0]
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def zone_flow_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of zones in the weighted trip-flow graph, with in and out weights."""
    t = Tables(spark, base)
    flows = checkpointed(zone_flows(t.trips, t.zones))
    ranks = pagerank(t.zones.select(F.col("zone_id").alias("node")).distinct(), flows).select(
        F.col("node").alias("zone_id"), F.col("rank").alias("pagerank"))
    out_w = flows.groupBy(F.col("a").alias("zone_id")).agg(F.sum("w").alias("out_weight"))
    in_w = flows.groupBy(F.col("b").alias("zone_id")).agg(F.sum("w").alias("in_weight"))
    return (ranks.join(out_w, "zone_id", "left").join(in_w, "zone_id", "left")
            .select("zone_id", "pagerank",
                    F.coalesce("out_weight", F.lit(0)).cast("long").alias("out_weight"),
                    F.coalesce("in_weight", F.lit(0)).cast("long").alias("in_weight")))


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of the nearest center (squared Euclidean); ties go to the lower index."""
    dx = points[:, None, 0] - centers[None, :, 0]
    dy = points[:, None, 1] - centers[None, :, 1]
    return np.argmin(dx * dx + dy * dy, axis=1)


def _round_summary(current: list, previous: list | None):
    """Per-partition sums for one Lloyd round, as a mapInPandas function.

    Each Arrow batch of points is assigned to the current centers in one
    vectorized step; the partition emits one row per cluster with the
    coordinate sums, the point count, the squared distances to the center
    and how many points changed cluster since the previous centers.  The
    centers travel with the function (k rows), so the Spark plan of every
    round is the same and nothing is recompiled.
    """
    cur = np.asarray(current, dtype=np.float64)
    prv = None if previous is None else np.asarray(previous, dtype=np.float64)
    k = len(cur)

    def summarize(batches):
        sl, so, sse = np.zeros(k), np.zeros(k), np.zeros(k)
        n, ch = np.zeros(k, dtype=np.int64), np.zeros(k, dtype=np.int64)
        for pdf in batches:
            pts = pdf[["lat", "lon"]].to_numpy(dtype=np.float64)
            if not len(pts):
                continue
            a = _nearest(pts, cur)
            np.add.at(sl, a, pts[:, 0])
            np.add.at(so, a, pts[:, 1])
            np.add.at(n, a, 1)
            dx, dy = pts[:, 0] - cur[a, 0], pts[:, 1] - cur[a, 1]
            np.add.at(sse, a, dx * dx + dy * dy)
            moved = a != _nearest(pts, prv) if prv is not None else np.ones(len(a), dtype=bool)
            np.add.at(ch, a[moved], 1)
        yield pd.DataFrame({"c": np.arange(k, dtype=np.int32), "sl": sl, "so": so, "n": n,
                            "sse": sse, "ch": ch})
    return summarize


ROUND_SCHEMA = "c int, sl double, so double, n long, sse double, ch long"


def _round(pts: DataFrame, current: list, previous: list | None) -> list:
    return (pts.mapInPandas(_round_summary(current, previous), ROUND_SCHEMA)
            .groupBy("c").agg(F.sum("sl").alias("sl"), F.sum("so").alias("so"),
                              F.sum("n").alias("n"), F.sum("sse").alias("sse"),
                              F.sum("ch").alias("ch"))
            .collect())


def kmeans_lloyd(points: DataFrame, centers: list[tuple[float, float]]) -> tuple[list, list]:
    """Lloyd's algorithm until no point changes cluster.

    Each round is one Spark job over the points (assign, compare with the
    previous centers' assignment, sum per cluster, combined map-side).
    Returns the final centers and, per cluster, (n_points, sse).
    """
    # Checkpointed (lineage cut, survives executor loss) and kept in memory
    # for the rounds that follow.
    pts = checkpointed(points.select("lat", "lon")).persist()
    prev = None
    current = [tuple(c) for c in centers]
    while True:
        stats = _round(pts, current, prev)
        if prev is not None and sum(r.ch for r in stats) == 0:
            break
        nxt = list(current)
        for r in stats:
            if r.n:
                nxt[r.c] = (r.sl / r.n, r.so / r.n)
        prev, current = current, nxt
    final = {r.c: (int(r.n), float(r.sse)) for r in _round(pts, current, None)}
    pts.unpersist()
    return current, [final.get(i, (0, 0.0)) for i in range(len(current))]


def ping_hotspot_kmeans(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Twelve hotspots of idle-driver positions, seeded at the centers of zones 1..12."""
    t = Tables(spark, base)
    idle = t.pings.dropDuplicates(["ping_id"]).filter(F.col("trip_id").isNull())
    seeds = (t.zones.filter(F.col("zone_id").between(1, k)).orderBy("zone_id")
             .select("center_lat", "center_lon").collect())
    centers, per_cluster = kmeans_lloyd(idle, [(r.center_lat, r.center_lon) for r in seeds])
    rows = [(i, float(a), float(b), n, sse)
            for i, ((a, b), (n, sse)) in enumerate(zip(centers, per_cluster))]
    return spark.createDataFrame(rows, "cluster_id int, center_lat double, center_lon double, "
                                       "n_points long, sse double")
