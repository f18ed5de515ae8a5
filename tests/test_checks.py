"""Input checks, alert text and approximate counts against plain Python over the same files."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from souk import jobs

from . import brute
from .conftest import data_dir

SCALES = ["odd", "sf0.001"]


def _rows(source: str, name: str, columns: list[str] | None = None) -> list[tuple]:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"), columns=columns)
    names = columns or table.column_names
    return [tuple(r[c] for c in names) for r in table.to_pylist()]


def _repeated_ids(rows: list[tuple]) -> int:
    """Ids (first column) with more than one distinct whole row."""
    per_id = Counter(r[0] for r in set(rows))
    return sum(1 for n in per_id.values() if n > 1)


def _extra_copies(rows: list[tuple]) -> int:
    return len(rows) - len(set(rows))


def _python_quality(source: str) -> dict[tuple[str, str], int]:
    customers = _rows(source, "customers")
    sellers = _rows(source, "sellers")
    products = _rows(source, "products")
    names = {r[0] for r in _rows(source, "category_names", ["product_category_name"])}
    orders = _rows(source, "market_orders", ["order_id", "customer_id",
                                             "order_purchase_timestamp"])
    items = _rows(source, "order_items")
    item_cols = pq.read_schema(os.path.join(source, "order_items.parquet")).names
    at = {c: i for i, c in enumerate(item_cols)}
    payments = _rows(source, "order_payments")
    pay_value = pq.read_schema(os.path.join(source, "order_payments.parquet")).names \
        .index("payment_value")
    scores = _rows(source, "order_reviews", ["review_score"])
    customer_ids = {r[0] for r in customers if r[0] is not None}
    seller_ids = {r[0] for r in sellers if r[0] is not None}
    product_ids = {r[0] for r in products if r[0] is not None}
    order_ids = {r[0] for r in orders if r[0] is not None}
    product_cat = pq.read_schema(os.path.join(source, "products.parquet")).names \
        .index("product_category_name")
    rejected = sum(1 for m in brute.messages(source) if brute.decode(m["value"])[1] is not None)
    return {
        ("customers", "repeated_id"): _repeated_ids(
            _rows(source, "customers", ["customer_id", "customer_unique_id",
                                        "customer_zip_code_prefix", "customer_city",
                                        "customer_state"])),
        ("sellers", "repeated_id"): _repeated_ids(sellers),
        ("products", "repeated_id"): _repeated_ids(products),
        ("products", "untranslated_category"): sum(
            1 for r in products if r[product_cat] is not None and r[product_cat] not in names),
        ("market_orders", "null_purchase_time"): sum(1 for r in orders if r[2] is None),
        ("market_orders", "unknown_customer"): sum(1 for r in orders if r[1] not in customer_ids),
        ("order_items", "unknown_order"): sum(1 for r in items if r[at["order_id"]] not in order_ids),
        ("order_items", "unknown_product"): sum(
            1 for r in items if r[at["product_id"]] not in product_ids),
        ("order_items", "unknown_seller"): sum(
            1 for r in items if r[at["seller_id"]] not in seller_ids),
        ("order_items", "repeated_row"): _extra_copies(items),
        ("order_payments", "null_value"): sum(1 for r in payments if r[pay_value] is None),
        ("order_payments", "repeated_row"): _extra_copies(payments),
        ("order_reviews", "null_score"): sum(1 for r in scores if r[0] is None),
        ("order_messages", "rejected"): rejected,
    }


@pytest.mark.parametrize("scale", SCALES)
def test_input_quality_report_matches_python(spark, scale):
    source = data_dir(scale)
    got = {(r.table_name, r.check): r.breaches
           for r in jobs.input_quality_report(spark, source).collect()}
    assert got == _python_quality(source)


@pytest.mark.parametrize("scale", SCALES)
def test_alert_lines_match_python(spark, scale):
    source = data_dir(scale)
    want = {}
    for r in brute.accepted(source):
        if r["total_price"] >= brute.THRESHOLD:
            count = r.get("item_count")
            want[(r["msg_partition"], r["msg_offset"])] = (
                f"⭐ High-value order: {str(r.get('order_id'))[:8]}... "
                f"${r['total_price']:.2f} ({count if count is not None else 'None'} items)")
    got = {(r.msg_partition, r.msg_offset): r.line
           for r in jobs.alert_text_lines(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approx_monthly_orders_within_five_percent(spark, scale):
    source = data_dir(scale)
    fact = jobs.fact_order_items_natural(spark, source)
    dates = jobs.dim_date(spark, source)
    exact = {(r.year, r.month): (r.o, r.c) for r in fact.join(dates, "date_key")
             .groupBy("year", "month")
             .agg(F.count_distinct("order_id").alias("o"),
                  F.count_distinct("customer_id").alias("c")).collect()}
    got = jobs.approx_monthly_orders(spark, source).collect()
    assert [(r.year, r.month) for r in got] == sorted(exact)
    for r in got:
        o, c = exact[(r.year, r.month)]
        assert abs(r.approx_orders - o) <= 0.05 * o and abs(r.approx_customers - c) <= 0.05 * c


@pytest.mark.parametrize("scale", SCALES)
def test_stream_rejects_quarantine_matches_python(spark, scale):
    source = data_dir(scale)
    want = {(m["msg_partition"], m["msg_offset"], brute.decode(m["value"])[1])
            for m in brute.messages(source) if brute.decode(m["value"])[1] is not None}
    got = {(r.msg_partition, r.msg_offset, r.reason)
           for r in jobs.stream_rejects(spark, source).collect()}
    assert got == want
