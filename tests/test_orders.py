"""Brand sets against a count of all subsets of every basket."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ridelake.plans.orders import brand_baskets, frequent_sets


def all_subsets(baskets, orders_per_set):
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    n = len(baskets)
    return {s: (c, c / n, 1.0 if len(s) == 1 else (c / n) / math.prod(counts[i,] / n for i in s))
            for s, c in counts.items() if orders_per_set * c >= n}


def test_sets_of_any_size(spark):
    baskets = [list("abcdefgh")] * 6 + [list("abx"), ["é"], ["a"], list("hg")] * 5 + [["b"]] * 4
    got = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 5).collect()
    assert {tuple(r[0]): pytest.approx(tuple(r)[1:]) for r in got} == all_subsets(baskets, 5)
    assert max(len(r[0]) for r in got) == 8


@pytest.mark.parametrize("total", [500, 501, 1000, 1500])
def test_bound_is_exact(spark, total):
    """Sets at the bound are in and those one order below it are not."""
    least = -(-total // 500)
    baskets = [["in"]] * least + [["out"]] * (least - 1)
    baskets += [["rest"]] * (total - len(baskets))
    rows = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    assert {r[0][0] for r in frequent_sets(rows, 500).collect()} == {"in", "rest"}


def test_no_baskets(spark):
    assert frequent_sets(spark.createDataFrame([], "items array<string>"), 500).collect() == []


def test_brands_of_orders(spark, odd):
    brand = {r.p_partkey: r.p_brand for r in spark.read.parquet(f"{odd}/part.parquet").collect()}
    baskets = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/lineitem.parquet").select("l_orderkey", "l_partkey").collect():
        if brand.get(r.l_partkey) is not None:
            baskets[r.l_orderkey].add(brand[r.l_partkey])
    got = {tuple(r[0]): pytest.approx(tuple(r)[1:]) for r in brand_baskets(spark, odd).collect()}
    assert got == all_subsets(list(baskets.values()), 500) and len(got) > 25
