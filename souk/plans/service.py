"""Service reports: delivery and answer times, lateness, payments and returning customers.

Percentiles are exact.  Spark keeps one counter for each distinct duration of a
group, so their memory follows the span of the durations, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.sequence import running_totals
from souk.schemas import MONEY
from souk.sources.raw import RawTables

_DAY = 86_400_000_000  # in microseconds


def _micros(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def _days(name: str) -> list[Column]:
    """Mean and 90th percentile of a column of microseconds, in days."""
    return [(F.avg(name) / _DAY).alias("avg_days"),
            (F.expr(f"percentile_disc(0.9) WITHIN GROUP (ORDER BY {name})") / _DAY).alias("p90_days")]


def delivery_days_by_state(raw: RawTables) -> DataFrame:
    """Days from purchase to delivery per customer state, and how they compare with the estimate."""
    states = raw.customers.select("customer_id", "customer_state").distinct()
    orders = raw.market_orders.where(F.col("order_purchase_timestamp").isNotNull()
                                     & F.col("order_delivered_customer_date").isNotNull()).select(
        "customer_id", _micros("order_purchase_timestamp", "order_delivered_customer_date").alias("_took"),
        F.date_diff(F.to_date("order_delivered_customer_date"),
                    F.to_date("order_estimated_delivery_date")).alias("_past"))
    return orders.join(states, "customer_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), *_days("_took"), F.avg("_past").alias("avg_days_past_estimate"),
        F.avg((F.col("_past") > 0).cast("int")).alias("late_share"))


def payment_type_mix(raw: RawTables) -> DataFrame:
    """Paid value and orders per purchase month and payment type, with each type's share."""
    months = raw.market_orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month"))
    paid = raw.order_payments.select("order_id", "payment_type", "payment_value").join(months, "order_id")
    zero = F.lit(0).cast("decimal(28,2)")
    # Per order first: the orders of a month are then counted without a second distinct count.
    per_order = paid.groupBy("year", "month", "order_id", "payment_type").agg(F.sum("payment_value").alias("_value"))
    types = per_order.groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_value"), zero).alias("_value"))
    totals = per_order.groupBy("year", "month").agg(
        F.count_distinct("order_id").alias("_orders"), F.coalesce(F.sum("_value"), zero).alias("_total"))
    return types.join(totals, ["year", "month"]).select(
        "year", "month", "payment_type", "orders", F.col("_value").cast(MONEY).alias("paid_value"),
        F.try_divide(F.col("_value").cast("double"), F.col("_total").cast("double")).alias("value_share"),
        (F.col("orders") / F.col("_orders")).alias("order_share"))


def repeat_customer_rate(raw: RawTables) -> DataFrame:
    """Share of persons who order again, per month of their first purchase."""
    persons = raw.customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
    orders = raw.market_orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", "order_purchase_timestamp")
    first = orders.join(persons, "customer_id").groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("_first"), F.count(F.lit(1)).alias("_orders"))
    return first.groupBy(F.year("_first").alias("year"), F.month("_first").alias("month")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("_orders") > 1).alias("repeat_persons"),
        F.avg((F.col("_orders") > 1).cast("int")).alias("repeat_rate"))


def seller_late_shipping(raw: RawTables) -> DataFrame:
    """Share of each seller's items that reached the carrier after their limit, latest seller first in rank."""
    shipped = raw.market_orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date")
    items = raw.order_items.select("order_id", "seller_id", "shipping_limit_date").join(shipped, "order_id")
    late = F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"))
    sellers = (items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"), late.alias("late_items"))
               .withColumn("late_share", F.col("late_items") / F.col("items")))
    # A seller's rank counts the sellers with higher shares: a running total over the shares present.
    shares = sellers.groupBy("late_share").agg(F.count(F.lit(1)).alias("_sellers"))
    ranks = running_totals(shares, [F.col("late_share").desc()], {"_so_far": F.col("_sellers")}).select(
        "late_share", (F.col("_so_far") - F.col("_sellers") + 1).cast("long").alias("lateness_rank"))
    return sellers.join(ranks, "late_share").select("seller_id", "items", "late_items", "late_share", "lateness_rank")


def review_answer_lag(raw: RawTables) -> DataFrame:
    """Days from a review to the shop's answer, per score."""
    reviews = raw.order_reviews.select("review_score", _micros("review_creation_date", "review_answer_timestamp").alias("_took"),
                                       F.isnull("review_answer_timestamp").alias("_open"))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("_open").alias("unanswered"), *_days("_took"),
        (F.max("_took") / _DAY).alias("max_days"))
