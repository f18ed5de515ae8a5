"""Checks on the raw inputs: what a load drops, multiplies or cannot translate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.codec import decode_messages
from souk.plans.star import dim_date, fact_order_items_natural
from souk.sources.raw import RawTables


def orphan_items(raw: RawTables) -> DataFrame:
    """Item rows whose order does not exist (every star drops them)."""
    return raw.order_items.join(raw.market_orders.select("order_id"), "order_id", "left_anti")


def orders_without_items(raw: RawTables) -> DataFrame:
    """Orders with no item rows; they vanish from the fact and from the order stream."""
    return (raw.market_orders.select("order_id", "order_status", "order_purchase_timestamp")
            .join(raw.order_items.select("order_id"), "order_id", "left_anti"))


def category_translation_gaps(raw: RawTables) -> DataFrame:
    """Native category names with no exactly equal translation, with products and items affected."""
    named = raw.products.where(F.col("product_category_name").isNotNull())
    gaps = named.join(raw.category_names.select("product_category_name"),
                      "product_category_name", "left_anti")
    products = gaps.select("product_category_name", "product_id").distinct()
    per_name = products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    items = (raw.order_items.select("product_id").join(products, "product_id")
             .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("item_rows")))
    return (per_name.join(items, "product_category_name", "left")
            .select("product_category_name", "products",
                    F.coalesce("item_rows", F.lit(0)).alias("item_rows")))


def approx_monthly_orders(raw: RawTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct orders and customers per month of the natural fact."""
    fact = fact_order_items_natural(raw)
    dated = fact.join(F.broadcast(dim_date(raw)), "date_key")
    return (dated.groupBy("year", "month")
            .agg(F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
            .orderBy("year", "month"))


def approx_state_customers(raw: RawTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct customers and persons per customer state."""
    return raw.customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_persons"))


def _repeated_ids(df: DataFrame, key: str) -> DataFrame:
    return df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")


def _extra_copies(df: DataFrame) -> F.Column:
    """Rows beyond the first of each group of identical rows."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("breaches"))


def input_quality_report(raw: RawTables, messages: DataFrame) -> DataFrame:
    """Rule breaches per (table_name, check), zeros included.

    Each check is its own aggregate; the union of one-row results is tiny.
    """
    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("breaches"))

    def ids(df: DataFrame, key: str) -> DataFrame:
        return count_rows(_repeated_ids(df, key))

    orders = raw.market_orders
    items = raw.order_items
    checks = [
        ("customers", "repeated_id", ids(raw.customers, "customer_id")),
        ("sellers", "repeated_id", ids(raw.sellers, "seller_id")),
        ("products", "repeated_id", ids(raw.products, "product_id")),
        ("products", "untranslated_category", count_rows(
            raw.products.where(F.col("product_category_name").isNotNull())
            .join(raw.category_names.select("product_category_name"),
                  "product_category_name", "left_anti"))),
        ("market_orders", "null_purchase_time",
         count_rows(orders.where(F.col("order_purchase_timestamp").isNull()))),
        ("market_orders", "unknown_customer", count_rows(
            orders.join(raw.customers.select("customer_id"), "customer_id", "left_anti"))),
        ("order_items", "unknown_order", count_rows(
            items.join(orders.select("order_id"), "order_id", "left_anti"))),
        ("order_items", "unknown_product", count_rows(
            items.join(raw.products.select("product_id"), "product_id", "left_anti"))),
        ("order_items", "unknown_seller", count_rows(
            items.join(raw.sellers.select("seller_id"), "seller_id", "left_anti"))),
        ("order_items", "repeated_row", _extra_copies(items)),
        ("order_payments", "null_value",
         count_rows(raw.order_payments.where(F.col("payment_value").isNull()))),
        ("order_payments", "repeated_row", _extra_copies(raw.order_payments)),
        ("order_reviews", "null_score",
         count_rows(raw.order_reviews.where(F.col("review_score").isNull()))),
        ("order_messages", "rejected",
         count_rows(decode_messages(messages).where(F.col("rejected")))),
    ]
    out = None
    for table, check, df in checks:
        part = df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                         F.col("breaches").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
