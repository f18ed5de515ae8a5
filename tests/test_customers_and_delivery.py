"""Delivery risk, product pairs and the comparison of topic and tables, beyond their reference SQL."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from souk import jobs
from souk.plans import baskets, delivery_risk
from souk.session import new_work_dir
from souk.sources.raw import RawTables

from . import brute
from .conftest import data_dir

CUT = "2018-01-01 00:00:00"


def _with(raw: RawTables, **changed) -> RawTables:
    return RawTables(**(raw.as_dict() | changed))


def test_late_orders_get_higher_risks(spark):
    rows = jobs.late_delivery_risk(spark, data_dir("sf0.01")).collect()
    known = [(r.late_risk, r.was_late) for r in rows if r.was_late is not None]
    late, timely = [x for x, y in known if y], [x for x, y in known if not y]
    right = sum((a > b) + (a == b) / 2 for a in late for b in timely) / (len(late) * len(timely))
    assert right >= 0.75 and abs(sum(x for x, _ in known) / len(known) - len(late) / len(known)) <= 0.05
    assert all(0 <= r.late_risk <= 1 for r in rows)
    source = RawTables.load(spark, data_dir("sf0.01"))
    assert len(rows) == source.market_orders.where(F.col("order_purchase_timestamp") >= CUT).count()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_risk_uses_only_what_is_known_at_purchase_and_the_model_can_be_read_back(spark, scale):
    raw, model_dir = RawTables.load(spark, data_dir(scale)), new_work_dir(spark, "test-risk")
    want = {r.order_id: r.late_risk for r in delivery_risk.late_delivery_risk(raw, model_dir).collect()}
    later = F.coalesce(F.col("order_purchase_timestamp") >= CUT, F.lit(False))
    orders = raw.market_orders
    for name in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        orders = orders.withColumn(name, F.when(later, F.lit("2017-01-01 00:00:00").cast("timestamp_ntz")).otherwise(F.col(name)))
    orders = orders.withColumn("order_status", F.when(later, "lost").otherwise(F.col("order_status")))
    changed = delivery_risk.late_delivery_risk(_with(raw, market_orders=orders), new_work_dir(spark, "test-risk")).collect()
    assert {r.order_id: r.late_risk for r in changed} == pytest.approx(want, abs=1e-9)
    again = delivery_risk.late_risk(PipelineModel.load(model_dir), delivery_risk.orders_at_purchase(raw)).where(F.col("order_id").isin(list(want)[:5]))
    assert {r.order_id: r.late_risk for r in again.collect()} == pytest.approx({k: want[k] for k in list(want)[:5]})


def test_risk_without_lessons(spark):
    raw = RawTables.load(spark, data_dir("sf0.001"))
    rows = delivery_risk.late_delivery_risk(raw, new_work_dir(spark, "test-risk"), "2000-01-01 00:00:00").collect()
    assert rows and all(0 <= r.late_risk <= 1 for r in rows)


def test_pairs_of_a_very_large_order(spark):
    items = [("big", k, f"p{k % 90:02}") for k in range(200)] + [("two", 1, "p01"), ("two", 2, "p02"), ("one", 1, "p01"), ("lost", 1, "p01")]
    raw = RawTables.load(spark, data_dir("sf0.001"))
    raw = _with(raw, order_items=spark.createDataFrame(items, "order_id string, order_item_id int, product_id string"),
                market_orders=spark.createDataFrame([("big",), ("two",), ("one",), ("none",)], "order_id string"))
    got = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(raw, basket_part=20).collect()}
    assert len(got) == 90 * 89 // 2 and all(a < b for a, b in got)
    both = got["p01", "p02"]
    assert (both.orders_together, both.orders_a, both.orders_b, both.lift) == (2, 3, 2, pytest.approx(2 * 3 / 6))
    assert Counter(r.orders_together for r in got.values()) == {1: 90 * 89 // 2 - 1, 2: 1}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_topic_against_tables(spark, scale):
    source = data_dir(scale)
    ours = {r.order_id: r for r in jobs.order_events(spark, source).collect()}
    last, seen = {}, Counter()
    for m in sorted(brute.accepted(source), key=lambda m: (m["broker_time"], m["msg_partition"], m["msg_offset"])):
        if m.get("order_id") is not None:
            last[m["order_id"]], seen[m["order_id"]] = m, seen[m["order_id"]] + 1
    got = {r.order_id: r for r in jobs.topic_table_reconciliation(spark, source).collect()}
    assert got.keys() == ours.keys() | last.keys()
    for key, row in got.items():
        assert row.deliveries == seen[key]
        assert row.found_in == ("both" if key in ours and key in last else "tables" if key in ours else "topic")
        if row.found_in != "both":
            assert (row.header_equal, row.item_gap, row.price_gap, row.freight_gap) == (None,) * 4
            continue
        a, b = ours[key], last[key]
        assert row.header_equal == ((a.customer_id, a.order_status, str(a.order_purchase_timestamp))
                                    == (b.get("customer_id"), b.get("order_status"), b.get("order_purchase_timestamp")))
        assert row.price_gap == b["total_price"] - a.total_price
        assert row.item_gap == (None if b.get("item_count") is None else b["item_count"] - a.item_count)


def test_lost_unexpected_repeated_and_altered_orders_show(spark):
    from souk.plans import reconcile
    day = datetime(2018, 1, 1)
    header = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, item_count bigint, total_price decimal(18,2), total_freight decimal(18,2)"

    def order(key, price="5.00", status="delivered"):
        return key, "c", status, day, 1, Decimal(price), Decimal("1.00")
    events = spark.createDataFrame([order("same"), order("lost"), order("altered"), order("repeated")], header)
    topic = [order("same"), order("unexpected"), order("altered", "5.01"), order("repeated", "9.00"), order("repeated", status=None)]
    accepted = spark.createDataFrame([(0, k, day + timedelta(hours=k), *row) for k, row in enumerate(topic)],
                                     f"msg_partition int, msg_offset long, broker_time timestamp_ntz, {header}")
    got = {r[0]: tuple(r)[1:] for r in reconcile.topic_table_reconciliation(events, reconcile.reported_orders(accepted)).collect()}
    zero = Decimal("0.00")
    assert got == {"same": ("both", 1, True, 0, zero, zero), "lost": ("tables", 0, None, None, None, None),
                   "unexpected": ("topic", 1, None, None, None, None), "altered": ("both", 1, True, 0, Decimal("0.01"), zero),
                   "repeated": ("both", 2, False, 0, zero, zero)}
