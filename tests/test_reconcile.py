"""Table comparison on made-up bags of rows and against Spark's own set operations."""

import random

from ridelake.operators.reconcile import bag_totals, differing_records

SCHEMA = "k long, v string, w double"


def test_each_kind_of_difference(spark):
    source = [(1, "a", 1.0), (2, None, 1.0), (2, None, 1.0), (3, "c", None), (4, "d", 1.0), (None, "n", 1.0)]
    copy = [(1, "a", 1.0), (2, None, 1.0), (3, "C", 0.0), (5, "e", 1.0), (None, "n", 1.0)]
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (source, copy))
    got = sorted((tuple(r) for r in differing_records(a, b, ["k"]).collect()))
    assert got == [(2, 2, 1, "count", []), (3, 1, 1, "changed", ["v", "w"]), (4, 1, 0, "missing", []),
                   (5, 0, 1, "extra", [])]
    assert differing_records(a, a, ["k"]).isEmpty()
    assert differing_records(a, a.limit(0), ["k"]).count() == 5


def test_totals_equal_set_operations(spark):
    rng = random.Random(3)
    bag = lambda: spark.createDataFrame([(rng.randrange(4), rng.choice(["x", None]), rng.choice([0.0, None]))
                                         for _ in range(60)], SCHEMA)
    a, b = bag(), bag()
    assert tuple(bag_totals(a, b).first()) == (
        a.intersectAll(b).count(), a.exceptAll(b).count(), b.exceptAll(a).count())
    assert tuple(bag_totals(a, a).first()) == (60, 0, 0)
    assert tuple(bag_totals(a.limit(0), a.limit(0)).first()) == (0, 0, 0)
