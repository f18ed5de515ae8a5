"""Round trips through the lake, the database and CSV, including a second overwrite."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.plans import loads, quality
from souk.session import new_work_dir
from souk.sources.raw import RawTables
from souk.streaming import monitor

from .conftest import data_dir


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_lake_load_stores_the_natural_star_and_overwrites(spark, scale):
    source = data_dir(scale)
    out = new_work_dir(spark, "test-lake")
    jobs.lake_star_load(spark, source, out_dir=out)
    counts = {r.table_name: r.row_count for r in jobs.lake_star_load(spark, source, out).collect()}
    built = loads.natural_star(RawTables.load(spark, source))
    for name, df in built.items():
        stored = spark.read.parquet(f"{out}/{name}")
        assert counts[name] == df.count()
        assert _same(stored, df), name
    brief = spark.read.parquet(f"{out}/reports/monthly_gmv_brief")
    assert _same(brief, jobs.monthly_gmv_brief(spark, source))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_csv_round_trip_keeps_every_raw_row(spark, scale):
    out = new_work_dir(spark, "test-csv")
    result = jobs.raw_csv_ingest(spark, data_dir(scale), out_dir=out).collect()
    assert len(result) == 8
    for r in result:
        assert r.rows_differing == 0, r.table_name


def test_review_text_survives_multiline_csv(spark):
    source = data_dir("odd")
    back = jobs.review_csv_ingest(spark, source, out_dir=new_work_dir(spark, "test-reviews"))
    original = RawTables.load(spark, source).order_reviews
    assert _same(back, original)
    assert back.where(F.col("review_comment_message").contains("\n")).count() > 0


def test_monitor_over_a_published_topic_agrees_with_the_order_summary(spark):
    source, topic = data_dir("sf0.001"), new_work_dir(spark, "test-roundtrip")
    received = jobs.order_topic_roundtrip(spark, source, topic_dir=topic)
    assert _same(received.select(jobs.order_events(spark, source).columns), jobs.order_events(spark, source))
    root = new_work_dir(spark, "test-roundtrip-monitor")
    for _ in range(2):  # a fresh checkpoint counts from the start although the results folder is in use
        checkpoint = new_work_dir(spark, "test-roundtrip-checkpoint")
        outputs = monitor.run_monitor(monitor.message_stream(spark, topic), root, checkpoint)
        assert monitor.monitor_summary(spark, outputs).collect() == jobs.order_summary(spark, source).collect()


def test_published_topic_holds_one_message_per_order_with_items(spark):
    source = data_dir("sf0.001")
    topic = new_work_dir(spark, "test-topic")
    published = jobs.order_event_publish(spark, source, topic_dir=topic)
    stored = spark.read.parquet(topic)
    places = sorted((r.msg_partition, r.msg_offset) for r in stored.collect())
    counts = [sum(p == k for p, _ in places) for k in range(3)]
    assert places == [(p, n) for p in range(3) for n in range(counts[p])]
    assert stored.count() == published.count() == jobs.order_events(spark, source).count()
    assert _same(stored.select(F.col("value").cast("string")),
                 published.select(F.col("value").cast("string")))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_approximate_counts_stay_within_their_error(spark, scale):
    raw = RawTables.load(spark, data_dir(scale))
    approx = {(r.customer_state): (r.approx_customers, r.approx_persons)
              for r in quality.approx_state_customers(raw).collect()}
    exact = {r.customer_state: (r.c, r.p) for r in raw.customers.groupBy("customer_state").agg(
        F.count_distinct("customer_id").alias("c"),
        F.count_distinct("customer_unique_id").alias("p")).collect()}
    assert approx.keys() == exact.keys()
    for state, (c, p) in exact.items():
        ac, ap = approx[state]
        assert abs(ac - c) <= max(2, 0.05 * c) and abs(ap - p) <= max(2, 0.05 * p), state


def test_order_value_quantiles_are_within_rank_error(spark):
    source = data_dir("sf0.001")
    prices = sorted(float(r.total_price) for r in jobs.order_events(spark, source).collect())
    n = len(prices)
    for r in jobs.order_value_quantiles(spark, source).collect():
        rank = sum(1 for p in prices if p <= r.value)
        assert abs(rank - r.q * n) <= max(1, n / 100) + 1, r
        assert r.share_at_or_above == pytest.approx(sum(1 for p in prices if p >= r.value) / n)
