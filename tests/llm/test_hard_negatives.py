"""Hard negatives against a search through all pairs of small made-up tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import hard_negatives
from ridelake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, slot string"


def all_pairs(rows, positives, negatives, low, high):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, label, vector in rows
              if None not in (i, label, vector) and vector
              and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(i, s) for s, i, other in scored
                       if other != label and low * -score <= 100 * -s <= high * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(found)


def made_up_vectors(seed, n=300, size=6):
    """Vectors around a few centers, some equal, some not usable, one of another length."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(4, size))
    vectors = (centers[rng.integers(0, 4, n)] + rng.normal(size=(n, size)) * 0.7).round(1).tolist()
    rows = [(i, int(rng.integers(0, 3)), vector) for i, vector in enumerate(vectors)]
    rows += [(n + i, 1, vectors[0]) for i in range(30)]
    return rows + [(1000, None, vectors[0]), (1010, 1, None), (1020, 1, []), (1030, 1, [None] * size),
                   (1040, 2, [math.nan] * size), (1050, 2, [math.inf] * size), (None, 1, vectors[1]),
                   (1060, 1, [1.0, 2.0]), (1061, 1, [1.0, 1.0]), (1062, 2, [1.0, 0.5]), (1070, 9, vectors[2])]


@pytest.mark.parametrize("seed, positives, negatives, block, step",
                         [(1, 5, 10, 2000, 500), (2, 3, 2, 7, 20), (3, 1, 4, 2000, 1)])
def test_equals_search_of_all_pairs(spark, monkeypatch, seed, positives, negatives, block, step):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ROW_STEP", step)
    rows = made_up_vectors(seed)
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives, negatives)
    result = sorted(map(tuple, found.collect()))
    assert result == all_pairs(rows, positives, negatives, 30, 90) and len(result) > 50


def test_no_rows_no_anchors_one_label(spark):
    table = spark.createDataFrame([(i, 1, [1.0, float(i)], 0, "x") for i in range(20)], SCHEMA)
    for rows in (table, table.limit(0), table.filter("vec_id % 10 > 0")):
        assert mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).collect() == []
