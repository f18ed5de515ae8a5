"""Declared types of the raw inputs, the order event and the order topic.

Raw tables are read by column name and cast to these types, so extra columns
in a source are ignored and column order never matters.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RAW_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "customers": [
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.StringType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ],
    "sellers": [
        ("seller_id", T.StringType()),
        ("seller_zip_code_prefix", T.StringType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ],
    "products": [
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_name_length", T.IntegerType()),
        ("product_description_length", T.IntegerType()),
        ("product_photos_qty", T.IntegerType()),
        ("product_weight_g", T.IntegerType()),
        ("product_length_cm", T.IntegerType()),
        ("product_height_cm", T.IntegerType()),
        ("product_width_cm", T.IntegerType()),
    ],
    "category_names": [
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ],
    "market_orders": [
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", T.TimestampNTZType()),
        ("order_approved_at", T.TimestampNTZType()),
        ("order_delivered_carrier_date", T.TimestampNTZType()),
        ("order_delivered_customer_date", T.TimestampNTZType()),
        ("order_estimated_delivery_date", T.TimestampNTZType()),
    ],
    "order_items": [
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", T.TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ],
    "order_payments": [
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
    ],
    "order_reviews": [
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", T.TimestampNTZType()),
        ("review_answer_timestamp", T.TimestampNTZType()),
    ],
}

# The order topic as a reader receives it: one row per delivered message.
ORDER_MESSAGES: list[tuple[str, T.DataType]] = [
    ("msg_partition", T.IntegerType()),
    ("msg_offset", T.LongType()),
    ("broker_time", T.TimestampNTZType()),
    ("value", T.BinaryType()),
]

# One order event: the order header plus its item totals.
ORDER_EVENT: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", T.TimestampNTZType()),
    ("item_count", T.LongType()),
    ("total_price", MONEY),
    ("total_freight", MONEY),
]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType for a list of (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])
