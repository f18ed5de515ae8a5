"""Hand-worked answers on a handful of raw rows that hit every tricky rule.

All rows are made up for the test:

* customer c2 is recorded with two spellings of its city, so its items count twice in the star;
  customer c1 appears twice as an identical row and counts once;
* product p2's category differs from the translated one only by a capital letter, and p3 has no
  category: both end in the "Unknown" group;
* order o1 has a zero-price item, two reviews (4 and 5, mean 4.5) and two payments;
* order o3 has reviews 2 and 3 (mean 2.5); both means are ties for the rounded score;
* February has no sales, so March's growth is against January;
* o2 costs exactly the high-value threshold; o4's customer is unknown; item oX has no order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from souk import jobs
from souk.functions import codec
from souk.schemas import RAW_TABLES, struct_of
from souk.session import new_work_dir

D = Decimal


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


ROWS = {
    "customers": [
        {"customer_id": "c1", "customer_city": "santos", "customer_state": "SP"},
        {"customer_id": "c1", "customer_city": "santos", "customer_state": "SP"},
        {"customer_id": "c2", "customer_city": "niteroi", "customer_state": "RJ"},
        {"customer_id": "c2", "customer_city": "Niteroi", "customer_state": "RJ"},
    ],
    "sellers": [{"seller_id": "s1", "seller_city": "campinas", "seller_state": "SP"}],
    "products": [
        {"product_id": "p1", "product_category_name": "beleza", "product_weight_g": 100},
        {"product_id": "p2", "product_category_name": "Beleza"},
        {"product_id": "p3", "product_category_name": None},
    ],
    "category_names": [{"product_category_name": "beleza",
                        "product_category_name_english": "health_beauty"}],
    "market_orders": [
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered",
         "order_purchase_timestamp": _ts("2018-01-10 10:00:00")},
        {"order_id": "o2", "customer_id": "c1", "order_status": "delivered",
         "order_purchase_timestamp": _ts("2018-03-05 09:30:00")},
        {"order_id": "o3", "customer_id": "c2", "order_status": "canceled",
         "order_purchase_timestamp": _ts("2018-03-06 23:59:59")},
        {"order_id": "o4", "customer_id": "c9", "order_status": "delivered",
         "order_purchase_timestamp": _ts("2018-03-07 00:00:00")},
    ],
    "order_items": [
        {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
         "price": D("100.00"), "freight_value": D("10.00")},
        {"order_id": "o1", "order_item_id": 2, "product_id": "p2", "seller_id": "s1",
         "price": D("0.00"), "freight_value": D("5.00")},
        {"order_id": "o2", "order_item_id": 1, "product_id": "p3", "seller_id": "s1",
         "price": D("500.00"), "freight_value": D("20.00")},
        {"order_id": "o3", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
         "price": D("50.00"), "freight_value": D("5.00")},
        {"order_id": "o4", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
         "price": D("70.00"), "freight_value": D("7.00")},
        {"order_id": "oX", "order_item_id": 1, "product_id": "p1", "seller_id": "s1",
         "price": D("999.00"), "freight_value": D("1.00")},
    ],
    "order_payments": [
        {"order_id": "o1", "payment_sequential": 1, "payment_value": D("100.00")},
        {"order_id": "o1", "payment_sequential": 2, "payment_value": D("15.00")},
    ],
    "order_reviews": [
        {"review_id": "r1", "order_id": "o1", "review_score": 4},
        {"review_id": "r2", "order_id": "o1", "review_score": 5},
        {"review_id": "r3", "order_id": "o2", "review_score": 3},
        {"review_id": "r4", "order_id": "o3", "review_score": 2},
        {"review_id": "r5", "order_id": "o3", "review_score": 3},
    ],
}


@pytest.fixture(scope="module")
def tiny(spark):
    root = new_work_dir(spark, "test-edge")
    for name, rows in ROWS.items():
        columns = [c for c, _ in RAW_TABLES[name]]
        data = [tuple(r.get(c) for c in columns) for r in rows]
        spark.createDataFrame(data, struct_of(RAW_TABLES[name])).coalesce(1) \
            .write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_gmv_counts_items_and_skips_the_gap(spark, tiny):
    # January: o1's two items (100 + 0).  March: o2 and o3, whose item counts twice
    # because c2 has two dimension rows; o4 (unknown customer) and oX drop out.
    assert _rows(jobs.monthly_gmv(spark, tiny)) == [
        (2018, 1, "January", 1, 100.0, 50.0),
        (2018, 3, "March", 2, 600.0, 200.0)]
    assert _rows(jobs.mom_growth(spark, tiny)) == [(2018, 1, 100.0, None), (2018, 3, 600.0, 500.0)]


def test_review_scores_round_ties_to_even(spark, tiny):
    # 4.5 -> 4 (two items of o1), 3 (o2), 2.5 -> 2 (o3, twice).
    assert _rows(jobs.review_distribution(spark, tiny)) == [
        (4.0, 2, 40.0), (3.0, 1, 20.0), (2.0, 2, 40.0)]


def test_unknown_category_groups_missing_and_untranslated(spark, tiny):
    # Unknown: 0 + 500 with reviews 4.5 and 3; health_beauty: 100 + 50 + 50, reviews 4.5, 2.5, 2.5.
    assert _rows(jobs.top_categories(spark, tiny)) == [
        ("Unknown", 2, 500.0, 3.75), ("health_beauty", 2, 200.0, 3.17)]


def test_zero_price_counts_in_means_but_not_in_the_ratio(spark, tiny):
    assert _rows(jobs.freight_ratio(spark, tiny, min_items=0)) == [
        ("health_beauty", 6.67, 66.67, 10.0), ("Unknown", 12.5, 250.0, 4.0)]
    assert _rows(jobs.freight_ratio(spark, tiny, min_items=2)) == [("health_beauty", 6.67, 66.67, 10.0)]


def test_exact_threshold_is_high_value(spark, tiny):
    # Events: o1 100, o2 500, o3 50, o4 70; the orphan item has no order.
    assert _rows(jobs.order_summary(spark, tiny)) == [(4, 720.0, 180.0, 1, 25.0)]
    assert [r.order_id for r in jobs.high_value_alerts(spark, tiny).collect()] == ["o2"]


def test_the_two_facts_treat_unknown_ids_differently(spark, tiny):
    natural = jobs.fact_order_items_natural(spark, tiny)
    keyed = jobs.fact_order_items_keyed(spark, tiny)
    assert sorted((r.order_id, r.order_item_id) for r in natural.collect()) == [
        ("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o3", 1), ("o4", 1)]
    assert sorted((r.order_id, r.order_item_id) for r in keyed.collect()) == [
        ("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o3", 1)]
    paid = {r.order_id: r.payment_value for r in natural.collect()}
    assert paid == {"o1": D("115.00"), "o2": None, "o3": None, "o4": None}


def test_dimensions_and_their_repeated_ids(spark, tiny):
    assert sorted(_rows(jobs.dim_customers(spark, tiny))) == [
        ("c1", "santos", "SP"), ("c2", "Niteroi", "RJ"), ("c2", "niteroi", "RJ")]
    assert _rows(jobs.repeated_dimension_ids(spark, tiny)) == [("customers", "c2", 2)]
    assert {r.product_id: r.category_name for r in jobs.dim_products(spark, tiny).collect()} == {
        "p1": "health_beauty", "p2": None, "p3": None}


def test_date_dimension_weekday_numbering(spark, tiny):
    sunday_one = {r.full_date: r for r in jobs.dim_date(spark, tiny).collect()}
    monday_zero = {r.full_date: r for r in jobs.dim_date_monday0(spark, tiny).collect()}
    day = dt.date(2018, 1, 10)
    assert set(sunday_one) == {day, dt.date(2018, 3, 5), dt.date(2018, 3, 6), dt.date(2018, 3, 7)}
    assert (sunday_one[day].date_key, sunday_one[day].weekday, sunday_one[day].weekday_name) == (
        20180110, 4, "Wednesday")
    assert monday_zero[day].weekday == 2


def test_decoder_takes_exactly_one_json_object(spark):
    # Deliberately broken and odd message texts, made up for the test.
    good = ['{"total_price":5}', '{"total_price":5}\n', ' {"total_price":5}\t ', '{"a":"}","total_price":5}']
    bad = ['{"total_price":5}{"x":1}', '{"total_price":5} junk}', '{"total_price":5},{"x":1}', '[{"total_price":5}]', '5', '', '{"total_price":5']
    rows = [(0, n, text.encode()) for n, text in enumerate(good + bad)]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset long, value binary")
    rejected = {r.msg_offset for r in codec.decode_messages(messages).where("rejected").collect()}
    assert rejected == set(range(len(good), len(good) + len(bad)))
