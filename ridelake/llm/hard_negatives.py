"""Hard negatives for contrastive training: rows of another label that score
close to, but clearly below, an anchor's positives.

Every positive sets a window of scores for its negatives, and the windows of one
anchor overlap.  Their upper limits split the scores into slots that do not.
Tasks keep only the best few rows of each slot, and the best rows at or below an
upper limit are then the best of its slot and all lower ones.

Anchors and rows meet in blocks: each task holds one block of anchors and lets its
share of the rows stream past, so its memory is bounded whatever the tables' size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import run_dir

ANCHOR_BLOCK = 2000
# Rows scored at once against a block of anchors.
ROW_STEP = 500
ENTRY = np.dtype([("anchor", np.int64), ("slot", np.int64), ("vec_id", np.int64), ("score", np.int64)])
FOUND = "anchor_id long, slot int, vec_id long, score long"


def usable_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and only finite components, these as whole numbers of 1 / ``scale``."""
    value = lambda x: x.cast("double")
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(value(x)) == float("inf")))
    return (rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").filter(~broken)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(
                "embedding", lambda x: F.floor(value(x) * scale).cast("double")).alias("vector")))


def first_of_each(entries: np.ndarray, k: int) -> np.ndarray:
    """The k best entries of every anchor and slot: highest scores, then smallest ids."""
    entries = entries[np.lexsort((entries["vec_id"], -entries["score"], entries["slot"], entries["anchor"]))]
    new = np.r_[True, (entries["anchor"][1:] != entries["anchor"][:-1])
                | (entries["slot"][1:] != entries["slot"][:-1])][:len(entries)]
    rank = np.arange(len(entries)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return entries[rank < k]


class AnchorBlock:
    """The best rows so far of each slot of a block of anchors.

    ``limits`` has the highest and the lowest score wanted in each slot of every
    anchor, the slots from high scores to low ones.
    """

    def __init__(self, ids, labels, vectors, upper, lower, same_label: bool, k: int):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.upper, self.lower = upper, lower.copy()
        self.same_label, self.k = same_label, k
        self.best = np.zeros(0, ENTRY)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors @ vectors.T
        fits = (self.labels[:, None] == labels) == self.same_label
        fits &= self.ids[:, None] != ids
        found = [self.best]
        for slot in range(self.upper.shape[1]):
            anchor, row = np.nonzero(fits & (scores <= self.upper[:, slot, None])
                                     & (scores >= self.lower[:, slot, None]))
            entries = np.empty(len(anchor), ENTRY)
            entries["anchor"], entries["slot"] = anchor, slot
            entries["vec_id"], entries["score"] = ids[row], scores[anchor, row]
            found.append(entries)
        if sum(map(len, found)) == len(self.best):
            return
        self.best = first_of_each(np.concatenate(found), self.k)
        # A full slot takes nothing below its last score any more.
        place = self.best["anchor"] * self.upper.shape[1] + self.best["slot"]
        last = np.flatnonzero(np.r_[place[1:] != place[:-1], True])
        full = last[np.diff(np.r_[-1, last]) == self.k]
        self.lower.reshape(-1)[place[full]] = self.best["score"][full]

    def result(self) -> pa.RecordBatch:
        return pa.record_batch({"anchor_id": self.ids[self.best["anchor"]],
                                "slot": self.best["slot"].astype(np.int32),
                                "vec_id": self.best["vec_id"], "score": self.best["score"]})


def best_by_slot(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best ``rows`` (vec_id, label, vector) for every slot of ``anchors``, which
    also have ``upper`` and ``lower``: the limits of their slots, from high to low."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    # A few parts for each task even out what hashing deals to it.
    parts = -(-4 * tasks // blocks)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    columns = ["size", "block", "part", "is_row", "vec_id", "label", "vector", "upper", "lower"]
    no_limits = F.lit(None).cast("array<double>")
    asking = anchors.withColumns({"block": place(blocks, 1), "part": every(parts), "is_row": F.lit(False)})
    passing = rows.withColumns({"block": every(blocks), "part": place(parts, 2), "is_row": F.lit(True),
                                "upper": no_limits, "lower": no_limits})

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def meet_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            side = batch.column(3).to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1) | (side[1:] != side[:-1])])
            for a, b in zip(bounds.tolist(), [*bounds[1:].tolist(), len(keys)]):
                piece = batch.slice(a, b - a)
                if tuple(keys[a]) != key:
                    if block:
                        yield block.result()
                    key, held, block = tuple(keys[a]), [], None
                if not side[a]:
                    held.append(piece)
                    continue
                if held:
                    ids, labels = (np.concatenate([p.column(i).to_numpy() for p in held]) for i in (4, 5))
                    block = AnchorBlock(ids, labels, *(np.concatenate([matrix(p.column(i)) for p in held])
                                                       for i in (6, 7, 8)), same_label, k)
                    held = []
                if block:
                    for at in range(0, b - a, ROW_STEP):
                        some = piece.slice(at, ROW_STEP)
                        block.meet(some.column(4).to_numpy(), some.column(5).to_numpy(), matrix(some.column(6)))
        if block:
            yield block.result()

    together = (asking.withColumn("size", F.size("vector")).select(columns)
                .unionByName(passing.withColumn("size", F.size("vector")).select(columns)))
    found = (together.repartition(tasks, "size", "block", "part")
             .sortWithinPartitions("size", "block", "part", "is_row").mapInArrow(meet_all, FOUND))
    return first_rows(found, ["anchor_id", "slot"], k)


def first_rows(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def slot_limits(positives: DataFrame, k: int, percent: tuple[int, int]) -> DataFrame:
    """Upper and lower limits of the k slots of each anchor, from its positives' scores."""
    limit = lambda i, share: F.get("scores", i) * share / 100
    upper = lambda i: F.coalesce(F.floor(limit(i, percent[1])).cast("double"), F.lit(float("-inf")))
    lower = lambda i: F.coalesce(F.greatest(F.ceil(limit(i, percent[0])), upper(i + 1) + 1), F.lit(float("inf")))
    slots = F.sequence(F.lit(0), F.lit(k - 1))
    return (positives.groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
            .select("vec_id", F.transform(slots, upper).alias("upper"),
                    F.transform(slots, lower).alias("lower")))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives for each positive of the anchors among ``rows`` (vec_id, label, embedding).

    Components are rounded down to whole numbers of 1 / ``scale``, and a row's
    score is its inner product with the anchor in these numbers (exact below
    2**53).  An anchor's positives are the best other rows of its label; a
    positive's negatives are the best rows of other labels that score from
    ``percent[0]`` to ``percent[1]`` percent of what it does.  Equal scores go by
    vec_id.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows without id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part.  Vectors of different lengths never
    meet.  Of anchors that repeat an id the first in order asks; other rows that
    repeat one count each.  Positives without such negatives have no rows.
    """
    usable = usable_vectors(rows, scale)
    unlimited = lambda value: F.array(F.lit(value))
    anchors = (usable.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
               .select("vec_id", "first.*"))
    folder = run_dir(rows.sparkSession, "hard-negatives")
    best_by_slot(anchors.withColumns({"upper": unlimited(float("inf")), "lower": unlimited(float("-inf"))}),
                 usable, True, positives).write.parquet(f"{folder}/positives")
    near = rows.sparkSession.read.schema(f"{FOUND}, rank int").parquet(f"{folder}/positives")
    found = best_by_slot(anchors.join(slot_limits(near, positives, percent), "vec_id"), usable, False, negatives)

    windows = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          (F.col("rank") - 1).alias("window"))
    # The window of a positive reaches from its own slot down through all lower ones.
    merged = first_rows(windows.join(found.drop("rank"), "anchor_id").filter("slot >= window"),
                        ["anchor_id", "window"], negatives)
    return (merged.filter(F.col("score") * 100 >= F.col("positive_score") * percent[0])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
