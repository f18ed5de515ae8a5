"""Scores of the persons behind the customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.sequence import running_totals
from souk.plans.star import order_item_totals
from souk.session import checkpoint_root
from souk.sources.raw import RawTables

GRADES = 5


def _graded(persons: DataFrame, measure: str, worst_first: Column, n: int, score: str) -> DataFrame:
    """Add a score from 1 to GRADES by the share of persons who are strictly worse on a measure.

    Persons are counted per value and the counts summed up in order, so equal values
    get equal scores and no task sorts all persons.
    """
    values = persons.groupBy(measure).agg(F.count(F.lit(1)).alias("holders"))
    worse = F.col("up_to") - F.col("holders")
    scores = running_totals(values, [worst_first], {"up_to": F.col("holders")}).select(
        measure, (F.floor(GRADES * worse / n) + 1).cast("int").alias(score))
    return persons.join(scores, measure)


def customer_rfm_scores(raw: RawTables) -> DataFrame:
    """How recently, how often and for how much every person bought, each with a score from 1 to 5 (best)."""
    checkpoint_root(raw.customers.sparkSession)
    accounts = raw.customers.select("customer_id", "customer_unique_id").distinct()
    dated = raw.market_orders.where(F.col("order_purchase_timestamp").isNotNull())
    last_day = dated.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    orders = (dated.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("day"))
              .join(order_item_totals(raw).select("order_id", "total_price"), "order_id", "left"))
    spent = F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(18,2)")
    persons = orders.join(accounts, "customer_id").groupBy("customer_unique_id").agg(
        F.max("day").alias("last"), F.count(F.lit(1)).alias("orders"), spent.alias("spent")).select(
        "customer_unique_id", F.date_diff(last_day, "last").alias("recency_days"), "orders", "spent").checkpoint()
    n = persons.count()
    graded = _graded(persons, "recency_days", F.desc("recency_days"), n, "recency_score")
    graded = _graded(graded, "orders", F.asc("orders"), n, "frequency_score")
    graded = _graded(graded, "spent", F.asc("spent"), n, "monetary_score")
    return graded.select("customer_unique_id", "recency_days", "orders", "spent", "recency_score", "frequency_score", "monetary_score")


def repeat_purchase_survival(raw: RawTables) -> DataFrame:
    """Share of persons who have not ordered again after each number of days (Kaplan-Meier estimate).

    Persons with one order count for as long as they have been observed: until the
    latest purchase of all.
    """
    persons = raw.customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
    orders = raw.market_orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", F.to_date("order_purchase_timestamp").alias("day"))
    last_day = orders.agg(F.max("day")).scalar()
    # Orders are counted per day first, so a person's list never has more entries than the calendar.
    days = orders.join(persons, "customer_id").groupBy("customer_unique_id", "day").agg(F.count(F.lit(1)).alias("orders"))
    listed = days.groupBy("customer_unique_id").agg(F.array_sort(F.collect_list(F.struct("day", "orders"))).alias("days"))
    first, second = F.col("days")[0], F.get("days", F.lit(1))
    again = F.when(first["orders"] > 1, first["day"]).otherwise(second["day"])
    waits = listed.select(F.date_diff(F.coalesce(again, last_day), first["day"]).alias("days"), again.isNotNull().alias("returned"))
    # One row for each number of days from here on: at most the days of the calendar.
    per_wait = waits.groupBy("days").agg(F.count(F.lit(1)).alias("persons"), F.count_if("returned").alias("returned"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    risks = per_wait.select("days", F.sum("persons").over(longer).alias("at_risk"), "returned").where("returned > 0")
    return risks.select("days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("still_waiting"))
