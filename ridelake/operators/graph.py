"""Graph operators on edge DataFrames: connected components and chain roots.

Both run as a short loop of joins and aggregations, each round checkpointed
to the session's checkpoint directory so the lineage stays flat.  Edges are
never expanded into all pairs of a group: a key shared by many nodes becomes
a star around its smallest node, so the edge count grows linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import checkpointed as _cut


def star_edges(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """Edges (src, dst) linking every node of a key to the key's smallest node.

    Nodes sharing a key end up in one component without emitting the pairs
    within the key; the per-key minimum is a map-side combined aggregation,
    so a hot key costs no more than a cold one.
    """
    hubs = memberships.groupBy(key).agg(F.min(node).alias("hub"))
    return (memberships.join(hubs, key)
            .select(F.col(node).alias("src"), F.col("hub").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .distinct())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``edges`` has columns (src, dst); ``nodes`` (column ``node``) adds
    isolated nodes.  Each round takes the minimum label over neighbours and
    then jumps each label to its own label (pointer jumping), which
    converges in a logarithmic number of rounds on paths and stars.
    Returns (node, component).
    """
    both = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
            .distinct())
    both = _cut(both)
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label"))
    if nodes is not None:
        extra = nodes.select(F.col("node").alias("u")).distinct()
        labels = (extra.join(labels, "u", "left")
                  .select("u", F.coalesce("label", "u").alias("label")))
    labels = _cut(labels)
    while True:
        neighbour = (both.join(labels.withColumnRenamed("u", "v").withColumnRenamed("label", "lv"),
                               "v")
                     .groupBy("u").agg(F.min("lv").alias("nl")))
        spread = (labels.join(neighbour, "u", "left")
                  .select("u", F.least("label", F.coalesce("nl", "label")).alias("label")))
        parent = spread.select(F.col("u").alias("p"), F.col("label").alias("pl"))
        jumped = (spread.join(parent, spread["label"] == parent["p"], "left")
                  .select("u", F.least("label", F.coalesce("pl", "label")).alias("label")))
        jumped = _cut(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "u")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("u").alias("node"), F.col("label").alias("component"))


def chain_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node's chain of parents to its root, by pointer jumping.

    ``parents`` has (node, parent) with parent null for roots.  Returns
    (node, root, depth); nodes whose chain runs into a cycle get null root
    and depth.  Each round doubles the distance every pointer covers; when a
    round resolves no further node, the unresolved ones are cycle-bound.
    """
    state = parents.select("node", F.col("parent").alias("ptr"),
                           F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("dist"))
    roots = parents.filter(F.col("parent").isNull()).select(F.col("node").alias("r"))
    state = _cut(state)
    unresolved_before = None
    while True:
        flagged = state.join(roots.withColumn("ptr_is_root", F.lit(True)),
                             state["ptr"] == roots["r"], "left").drop("r")
        open_rows = flagged.filter(F.col("ptr").isNotNull() & F.col("ptr_is_root").isNull())
        unresolved = open_rows.count()
        if unresolved == 0 or unresolved == unresolved_before:
            break
        unresolved_before = unresolved
        nxt = state.select(F.col("node").alias("q"), F.col("ptr").alias("qptr"),
                           F.col("dist").alias("qdist"))
        step = (flagged.join(nxt, flagged["ptr"] == nxt["q"], "left")
                .select("node",
                        F.when(F.col("ptr_is_root").isNull() & F.col("qptr").isNotNull(),
                               F.col("qptr")).otherwise(F.col("ptr")).alias("ptr"),
                        F.when(F.col("ptr_is_root").isNull() & F.col("qptr").isNotNull(),
                               F.col("dist") + F.col("qdist")).otherwise(F.col("dist"))
                        .alias("dist")))
        state = _cut(step)
    final = state.join(roots.withColumn("ptr_is_root", F.lit(True)),
                       state["ptr"] == roots["r"], "left")
    resolved = F.col("ptr").isNull() | F.col("ptr_is_root").isNotNull()
    return final.select(
        "node",
        F.when(F.col("ptr").isNull(), F.col("node"))
        .when(resolved, F.col("ptr")).alias("root"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"))


def descendant_counts(parents: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per node, how many eligible nodes have it on their chain of parents.

    Counts move up one level per round as (ancestor, count) aggregates, so a
    round is as large as the number of distinct ancestors at that level,
    never one row per (node, ancestor) pair.  ``eligible`` (column ``node``)
    must only hold nodes whose chains end at a root.
    """
    up = parents.filter(F.col("parent").isNotNull())
    level = (eligible.join(up, "node")
             .groupBy(F.col("parent").alias("anc")).agg(F.count(F.lit(1)).alias("n")))
    level = _cut(level)
    total = level
    while level.limit(1).count() > 0:
        level = (level.join(up, level["anc"] == up["node"])
                 .groupBy(F.col("parent").alias("anc")).agg(F.sum("n").alias("n")))
        level = _cut(level)
        total = total.unionByName(level)
    return total.groupBy(F.col("anc").alias("node")).agg(F.sum("n").alias("downline"))
