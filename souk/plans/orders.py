"""Order events and the monitor's batch reports over them.

An order event is one order that has items: its header plus item count and
price and freight totals.  The same summary, alert and milestone rules run in
batch here and on the order stream in :mod:`souk.streaming.monitor`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.money import mean_money, money_out, percent
from souk.operators.sequence import running_totals
from souk.plans.star import order_item_totals
from souk.sources.raw import RawTables

HIGH_VALUE = Decimal("500.00")
EVENT_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "item_count", "total_price", "total_freight"]


def _threshold(threshold) -> Column:
    return F.lit(Decimal(str(threshold))).cast("decimal(18,2)")


def is_high_value(price: Column, threshold=HIGH_VALUE) -> Column:
    """An order at or above the threshold is high-value (exactly 500.00 included)."""
    return price >= _threshold(threshold)


def order_events(raw: RawTables) -> DataFrame:
    """One row per order with items and no null field: header plus item totals."""
    orders = raw.market_orders.select("order_id", "customer_id", "order_status",
                                      "order_purchase_timestamp")
    return orders.join(order_item_totals(raw), "order_id").select(*EVENT_COLUMNS).dropna()


def high_value_alerts(events: DataFrame, threshold=HIGH_VALUE) -> DataFrame:
    """Orders at or above the threshold, with the first 8 characters of their id."""
    return events.where(is_high_value(F.col("total_price"), threshold)).select(
        F.substring("order_id", 1, 8).alias("order_id_prefix"), "order_id",
        F.col("total_price").cast("double").alias("total_price"), "item_count")


def summary_parts(events: DataFrame, threshold=HIGH_VALUE) -> DataFrame:
    """One row of exact running totals: orders, GMV and high-value count."""
    return events.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(28,2)")).alias("total_gmv"),
        F.count_if(is_high_value(F.col("total_price"), threshold)).alias("high_value"))


def summary_columns(orders: Column, gmv: Column, high: Column) -> list[Column]:
    """The summary's output columns from exact totals."""
    return [orders.alias("total_orders"), money_out(gmv).alias("total_gmv"),
            mean_money(gmv, orders).alias("avg_order_value"), high.alias("high_value"),
            percent(high, orders).alias("high_value_pct")]


def order_summary(events: DataFrame, threshold=HIGH_VALUE) -> DataFrame:
    """Orders, GMV, mean order value, high-value count and share over all events."""
    parts = summary_parts(events, threshold)
    return parts.select(*summary_columns(F.col("total_orders"), F.col("total_gmv"),
                                         F.col("high_value")))


def milestones(events: DataFrame, order: list[Column], n: int = 1000,
               threshold=HIGH_VALUE) -> DataFrame:
    """Cumulative totals at every n-th event in the given total order; never reset.

    No row is produced for a trailing block shorter than n.
    """
    run = running_totals(
        events, order=order,
        sums={"_gmv": F.col("total_price"),
              "_high": is_high_value(F.col("total_price"), threshold).cast("long")},
        position="total_orders")
    at = run.where(F.col("total_orders") % n == 0)
    return at.select("total_orders", money_out(F.col("_gmv")).alias("total_gmv"),
                     mean_money(F.col("_gmv"), F.col("total_orders")).alias("avg_order_value"),
                     F.col("_high").cast("long").alias("high_value")).orderBy("total_orders")


def order_milestones(events: DataFrame, n: int = 1000, threshold=HIGH_VALUE) -> DataFrame:
    """Milestones in purchase order: purchase time, then order id."""
    ordered = events.select("order_purchase_timestamp", "order_id", "total_price")
    return milestones(ordered, [F.col("order_purchase_timestamp").asc_nulls_first(),
                                F.col("order_id").asc_nulls_first()], n, threshold)


def high_value_orders_by_month(events: DataFrame, threshold=HIGH_VALUE) -> DataFrame:
    """Events, high-value count and share, and GMV per purchase month."""
    ts = F.col("order_purchase_timestamp")
    g = events.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_high_value(F.col("total_price"), threshold)).alias("high_value"),
        F.sum("total_price").alias("_gmv"))
    return g.select("year", "month", "orders", "high_value",
                    percent(F.col("high_value"), F.col("orders")).alias("high_value_pct"),
                    money_out(F.col("_gmv")).alias("gmv")).orderBy("year", "month")


QUANTILE_LEVELS = [0.5, 0.9, 0.99, 0.999]


def order_value_quantiles(events: DataFrame, levels=QUANTILE_LEVELS,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate order-value quantiles and the exact share of orders at or above each.

    ``percentile_approx`` keeps a fixed-size sketch per partition and merges
    them, so its rank error is at most N / accuracy.  The shares come from one
    more aggregate pass with one conditional count per level.
    """
    qs = events.agg(F.percentile_approx("total_price", list(levels), accuracy).alias("q"))
    row = qs.first()
    values = list(row["q"]) if row and row["q"] is not None else [None] * len(levels)
    counts = events.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col("total_price") >= F.lit(v)).alias(f"c{i}") if v is not None
        else F.lit(None).cast("long").alias(f"c{i}") for i, v in enumerate(values)])
    rows = [F.struct(F.lit(float(q)).alias("q"),
                     F.lit(None if v is None else float(v)).cast("double").alias("value"),
                     (F.col(f"c{i}") / F.col("n")).alias("share_at_or_above"))
            for i, (q, v) in enumerate(zip(levels, values))]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def order_status_breakdown(raw: RawTables) -> DataFrame:
    """Orders, orders with items, items and item value per order status."""
    per_order = raw.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_gmv"))
    joined = raw.market_orders.select("order_id", "order_status").join(per_order, "order_id", "left")
    g = joined.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.count("_items").alias("orders_with_items"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
        F.sum("_gmv").alias("_gmv"))
    return g.select("order_status", "orders", "orders_with_items", "items",
                    money_out(F.coalesce(F.col("_gmv"), F.lit(0).cast("decimal(28,2)"))).alias("gmv"))


def payment_vs_items_gap(raw: RawTables) -> DataFrame:
    """Per order with items: item price plus freight, what was paid, and the difference."""
    from souk.plans.star import order_payment_totals
    zero = F.lit(0).cast("decimal(18,2)")
    items = raw.order_items.groupBy("order_id").agg(
        F.sum(F.coalesce("price", zero) + F.coalesce("freight_value", zero)).alias("_total"))
    out = (raw.market_orders.select("order_id").join(items, "order_id")
           .join(order_payment_totals(raw), "order_id", "left"))
    return out.select("order_id", F.col("_total").cast("decimal(18,2)").alias("item_total"),
                      F.col("payment_value").cast("decimal(18,2)").alias("paid"),
                      (F.col("payment_value") - F.col("_total")).cast("decimal(18,2)").alias("gap"))
