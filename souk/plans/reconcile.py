"""What the order topic reported against what the order tables hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = ["customer_id", "order_status", "order_purchase_timestamp"]
MEASURES = {"item_count": "item_gap", "total_price": "price_gap", "total_freight": "freight_gap"}


def reported_orders(accepted: DataFrame) -> DataFrame:
    """Each order's last accepted message in arrival order, and how many it had (deliveries)."""
    fields = F.struct(*[F.col(c) for c in (*HEADER, *MEASURES)])
    return (accepted.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.max_by(fields, F.struct("broker_time", "msg_partition", "msg_offset")).alias("last"), F.count(F.lit(1)).alias("deliveries"))
            .select("order_id", "deliveries", "last.*"))


def topic_table_reconciliation(events: DataFrame, reported: DataFrame) -> DataFrame:
    """One row per order on either side: lost, unexpected, repeated and altered orders show at once.

    ``events`` are the orders as the tables give them, ``reported`` as the topic does
    (:func:`reported_orders`).  found_in tells which side knows the order.  For orders
    on both sides header_equal says whether all header fields agree (a null agrees
    with nothing), and the gaps are the topic's values minus the tables'.
    """
    ours, theirs = events.alias("ours"), reported.alias("theirs")
    both = F.col("ours.order_id").isNotNull() & F.col("theirs.order_id").isNotNull()
    agrees = F.lit(True)
    for name in HEADER:
        agrees = agrees & F.coalesce(F.col(f"ours.{name}") == F.col(f"theirs.{name}"), F.lit(False))
    gaps = [(F.col(f"theirs.{name}") - F.col(f"ours.{name}")).cast("bigint" if name == "item_count" else "decimal(18,2)").alias(gap)
            for name, gap in MEASURES.items()]  # null where a side is missing
    return ours.join(theirs, F.col("ours.order_id") == F.col("theirs.order_id"), "full").select(
        F.coalesce("ours.order_id", "theirs.order_id").alias("order_id"),
        F.when(both, "both").when(F.col("theirs.order_id").isNull(), "tables").otherwise("topic").alias("found_in"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"), F.when(both, agrees).alias("header_equal"), *gaps)
