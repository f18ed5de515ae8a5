"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.sources.raw import RawTables

BASKET_PART = 1000  # products of one order that are paired in one group


def _pairs(baskets: DataFrame, part: int) -> DataFrame:
    """Each pair of different products of an order, once, the smaller id first.

    Products of a very large order are dealt to parts, and every two parts meet in
    a group of their own: no task gets more than ``part`` squared pairs of one order.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1")
    parts = F.ceil(F.col("products") / part).cast("int")
    dealt = baskets.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), parts).cast("int"))
    left = dealt.select("order_id", F.col("product_id").alias("left"), F.col("own").alias("low"),
                        F.explode(F.sequence("own", parts - 1)).alias("high"))
    right = dealt.select("order_id", F.col("product_id").alias("right"), F.explode(F.sequence(F.lit(0), "own")).alias("low"),
                         F.col("own").alias("high"))
    met = left.join(right, ["order_id", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("left") < F.col("right")))
    return met.select(F.least("left", "right").alias("product_a"), F.greatest("left", "right").alias("product_b"))


def products_bought_together(raw: RawTables, basket_part: int = BASKET_PART) -> DataFrame:
    """How many orders hold both products of a pair, and how much more often than by chance (lift).

    An order counts once for a pair, however many items of a product it has.
    """
    baskets = (raw.order_items.select("order_id", "product_id").distinct()
               .join(raw.market_orders.select("order_id"), "order_id", "left_semi"))
    n = baskets.agg(F.count_distinct("order_id")).scalar()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    together = _pairs(baskets, basket_part).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        together = together.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together").cast("double") * n / chance).alias("lift"))
