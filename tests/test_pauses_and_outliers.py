"""Quiet periods over several triggers, planted outlier days and a survival table worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from souk.plans import persons, reports
from souk.session import new_work_dir
from souk.sources.raw import RawTables
from souk.streaming import monitor

from .conftest import data_dir


def test_pauses_are_found_over_several_triggers_and_out_of_order(spark):
    start = datetime(2018, 1, 1)
    hours = [0, 1, 4, 7.5, 20, 20, 23.0001]  # a pause of exactly three hours isn't listed
    topic = new_work_dir(spark, "test-topic")
    for part in ([20, 1], [0, 23.0001, 4], [7.5, 20]):
        rows = [(0, hours.index(h), start + timedelta(hours=h), b"") for h in part]
        spark.createDataFrame(rows, "msg_partition int, msg_offset long, broker_time timestamp_ntz, value binary").coalesce(1).write.mode("append").parquet(topic)
    out = new_work_dir(spark, "test-quiet")
    stream = monitor.message_stream(spark, topic, max_files_per_trigger=1)
    got = monitor.order_quiet_periods(stream, f"{out}/out", f"{out}/checkpoint").collect()
    pauses = [((r.quiet_from - start) / timedelta(hours=1), r.quiet_seconds) for r in sorted(got)]
    assert pauses == [(4, 12600), (7.5, 45000), (20, 10800)]


def test_planted_outliers_are_found_and_gaps_count_as_days(spark):
    first = date(2018, 1, 1)
    gmv = {k: 100.0 + k % 7 for k in range(60)} | {40: 500.0, 45: None}
    del gmv[50]
    days = spark.createDataFrame([(first + timedelta(days=k), v) for k, v in gmv.items()], "full_date date, gmv double")
    got = {(r.full_date - first).days: r for r in reports.daily_gmv_outliers(days).collect()}
    assert sorted(got) == list(range(60)) and got[50].gmv == got[45].gmv == 0
    assert all(got[k].usual_gmv is None and got[k].verdict is None for k in range(35))
    assert {k: got[k].verdict for k in range(35, 60) if got[k].verdict != "normal"} == {40: "high", 45: "low", 50: "low"}
    assert (got[35].usual_gmv, got[35].spread) == (103.0, 2.0)


def test_survival_by_hand(spark):
    raw = RawTables.load(spark, data_dir("sf0.001"))
    day = datetime(2018, 1, 1)
    # a returns on the same day, b after 2 days, c after 4; d was seen for 3 days, e for 10.
    orders = [("a", 0), ("a", 0), ("a", 9), ("b", 1), ("b", 3), ("c", 1), ("c", 5), ("d", 7), ("e", 0), ("nobody", 10)]
    tables = raw.as_dict() | {
        "customers": spark.createDataFrame([(c, c) for c in "abcde"] * 2, "customer_id string, customer_unique_id string"),
        "market_orders": spark.createDataFrame([(c, day + timedelta(days=k, hours=1)) for c, k in orders], "customer_id string, order_purchase_timestamp timestamp_ntz")}
    got = [tuple(r) for r in persons.repeat_purchase_survival(RawTables(**tables)).orderBy("days").collect()]
    assert got == [(0, 5, 1, pytest.approx(4 / 5)), (2, 4, 1, pytest.approx(3 / 5)), (4, 2, 1, pytest.approx(3 / 10))]
