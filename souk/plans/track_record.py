"""What was known of a seller when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.sequence import running_totals
from souk.sources.raw import RawTables


def seller_record_at_sale(raw: RawTables) -> DataFrame:
    """Each seller's earlier orders and reviews as of each of their orders.

    All sellers' events lie on one time line, sorted by seller and time, whose running
    totals are spread over all tasks; a seller's own totals are differences on it.  So
    a seller with a third of all orders needs no task of their own.
    """
    dated = raw.market_orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", F.col("order_purchase_timestamp").alias("at"))
    sales = raw.order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct().join(dated, "order_id")
    # A review counts from the day after it was written.
    known_from = F.date_add(F.to_date("review_creation_date"), 1).cast("timestamp_ntz")
    reviews = (raw.order_reviews.where(F.col("review_score").isNotNull() & F.col("review_creation_date").isNotNull())
               .groupBy("order_id", known_from.alias("at")).agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score")))
    events = sales.select("seller_id", "at", F.lit(1).alias("orders"), F.lit(0).alias("reviews"), F.lit(0).alias("score")).unionByName(
        sales.drop("at").join(reviews, "order_id").select("seller_id", "at", F.lit(0).alias("orders"), "reviews", "score"))
    moments = events.groupBy("seller_id", "at").agg(*[F.sum(c).alias(c) for c in ("orders", "reviews", "score")])
    line = running_totals(moments, [F.asc("seller_id"), F.asc("at")], {f"all_{c}": F.col(c) for c in ("orders", "reviews", "score")})
    # No total ever falls, so a seller's smallest one is where their part of the line begins.
    begins = line.groupBy("seller_id").agg(*[F.min(F.col(f"all_{c}") - F.col(c)).alias(f"{c}_before") for c in ("orders", "reviews", "score")])
    records = line.where("orders > 0").join(begins, "seller_id").select(
        "seller_id", "at", (F.col("all_orders") - F.col("orders") - F.col("orders_before")).alias("prior_orders"),
        (F.col("all_reviews") - F.col("reviews_before")).alias("prior_reviews"), (F.col("all_score") - F.col("score_before")).alias("score"))
    return sales.join(records, ["seller_id", "at"]).select(
        "order_id", "seller_id", "prior_orders", "prior_reviews", F.try_divide("score", "prior_reviews").alias("prior_score"))
