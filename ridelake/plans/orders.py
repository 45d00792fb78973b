"""Revenue and market-basket reports over the order, line item, part and customer tables."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import Tables


# Sets of brands are listed from one order in so many on.
ORDERS_PER_SET = 500


def frequent_sets(baskets: DataFrame, orders_per_set: int) -> DataFrame:
    """Every set of items contained in at least one of ``orders_per_set`` baskets.

    ``baskets`` has one array ``items`` of distinct values per basket.  Sets of
    any size are found by FP-growth, which deals the baskets out by item and
    mines each share apart.  Returns items (sorted), n (baskets that hold them
    all), support and lift: support over what independent items would have.
    """
    total = baskets.count()
    least = -(-total // orders_per_set)
    # Half a basket below the bound, so that rounding can't move it.
    growth = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0) / max(total, 1))
    found = (growth.fit(baskets).freqItemsets
             .select(F.array_sort("items").alias("items"), F.col("freq").alias("n")))
    support = F.col("n") / F.lit(max(total, 1))
    # Few items are frequent: at most orders_per_set times the mean size of a basket.
    single = found.filter(F.size("items") == 1).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("items")[0], support))).alias("single"))
    expected = F.aggregate("items", F.lit(1.0), lambda p, item: p * F.col("single")[item])
    return found.join(F.broadcast(single)).select(
        "items", "n", support.alias("support"),
        F.when(F.size("items") == 1, 1.0).otherwise(support / expected).alias("lift"))


def brand_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Sets of brands bought together in at least 0.2 % of the orders, with their lift."""
    t = Tables(spark, base)
    brands = t.part.filter("p_brand IS NOT NULL").select("p_partkey", "p_brand")
    baskets = (t.lineitem.select("l_orderkey", "l_partkey")
               .join(brands, F.col("l_partkey") == F.col("p_partkey"))
               .groupBy("l_orderkey").agg(F.collect_set("p_brand").alias("items")).select("items"))
    return frequent_sets(baskets, ORDERS_PER_SET).select(
        F.col("items").alias("brands"), F.col("n").alias("n_orders"), "support", "lift")


def revenue_by_region_year(spark: SparkSession, base: str) -> DataFrame:
    """Line count and discounted revenue per customer region and order year.

    Money is summed as exact decimals (two digits) and cast to double once at
    the end, so the total does not depend on partition order.  Lines are
    pre-aggregated per order before the join to orders, which shrinks the
    largest input to one row per order ahead of the shuffle.
    """
    t = Tables(spark, base)
    price = F.col("l_extendedprice").cast("decimal(12,2)")
    discount = F.col("l_discount").cast("decimal(4,2)")
    per_order = (t.lineitem
                 .select("l_orderkey", (price * (F.lit(1) - discount)).alias("rev"))
                 .groupBy("l_orderkey")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rev").alias("rev")))
    geo = (t.customer.select("c_custkey", "c_nationkey")
           .join(t.nation.select("n_nationkey", "n_regionkey"),
                 F.col("c_nationkey") == F.col("n_nationkey"))
           .join(t.region.select("r_regionkey", "r_name"),
                 F.col("n_regionkey") == F.col("r_regionkey"))
           .select("c_custkey", "r_name"))
    orders = t.orders.select("o_orderkey", "o_custkey",
                             F.year("o_orderdate").cast("int").alias("order_year"))
    joined = (per_order
              .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
              .join(geo, F.col("o_custkey") == F.col("c_custkey")))
    return (joined.groupBy("r_name", "order_year")
            .agg(F.sum("n").alias("n_lines"), F.sum("rev").cast("double").alias("revenue")))


# Reference SQL: line count and decimal revenue per region and order year.
REVENUE_BY_REGION_YEAR_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2))
                * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders   ON l_orderkey  = o_orderkey
JOIN customer ON o_custkey   = c_custkey
JOIN nation   ON c_nationkey = n_nationkey
JOIN region   ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""
