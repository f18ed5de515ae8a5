"""The codec and the stream jobs against plain-Python versions of the same results.

The Python side decodes each message with the ``json`` module and keeps
money as ``Decimal``, so it shares no code with the Spark codec.  Stream
results are checked after one micro-batch and after several.
"""

from __future__ import annotations

import datetime as dt
import pathlib
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.functions import codec
from souk.session import new_work_dir
from souk.sources.raw import read_messages
from souk.streaming import monitor

from . import brute
from .conftest import data_dir

SCALES = ["odd", "sf0.001"]


def _arrival(r):
    return (r["broker_time"], r["msg_partition"], r["msg_offset"])


def _float(v):
    return None if v is None else float(v)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_flags_and_prices_match_python(spark, scale):
    source = data_dir(scale)
    got = {(r.msg_partition, r.msg_offset): r
           for r in jobs.event_json_decode(spark, source).collect()}
    msgs = brute.messages(source)
    assert len(got) == len(msgs)
    for m in msgs:
        fields, reason = brute.decode(m["value"])
        row = got[(m["msg_partition"], m["msg_offset"])]
        assert row.rejected == (reason is not None), m["value"]
        if reason is None:
            assert row.total_price == fields["total_price"], m["value"]
            assert row.order_id == fields.get("order_id")
            assert row.order_status == fields.get("order_status")


@pytest.mark.parametrize("scale", SCALES)
def test_reject_reasons_match_python(spark, scale):
    source = data_dir(scale)
    got = {(r.msg_partition, r.msg_offset, r.reason)
           for r in codec.rejects(read_messages(spark, source)).collect()}
    want = set()
    for m in brute.messages(source):
        _, reason = brute.decode(m["value"])
        if reason is not None:
            want.add((m["msg_partition"], m["msg_offset"], reason))
    assert got == want


def test_encode_then_decode_is_exact(spark):
    source = data_dir("sf0.001")
    events = jobs.order_events(spark, source)
    encoded = codec.encode_events(events).select(
        F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        F.col("value").cast("binary").alias("value"))
    decoded = codec.decoded_events(encoded)
    assert decoded.where("rejected").count() == 0
    back = decoded.select(*codec.EVENT_FIELDS)
    original = events.select(*codec.EVENT_FIELDS)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_stream_summary_matches_python(spark, scale):
    source = data_dir(scale)
    got = jobs.stream_summary(spark, source).collect()
    assert [tuple(got[0])] == [brute.summary(brute.accepted(source))]


@pytest.mark.parametrize("scale", SCALES)
def test_monitor_summary_equals_stream_summary(spark, scale):
    source = data_dir(scale)
    assert (jobs.order_stream_monitor(spark, source).collect()
            == jobs.stream_summary(spark, source).collect())


def _python_milestones(rows, n):
    rows = sorted(rows, key=_arrival)
    out, gmv, high = [], Decimal("0.00"), 0
    for i, r in enumerate(rows, start=1):
        gmv += r["total_price"]
        high += r["total_price"] >= brute.THRESHOLD
        if i % n == 0:
            out.append((i, brute.half_up(gmv, 2), brute.half_up(gmv / i, 2), high))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_stream_milestones_match_python(spark, scale):
    source = data_dir(scale)
    n = 40
    got = sorted(tuple(r) for r in jobs.stream_milestones(spark, source, n=n).collect())
    assert got == _python_milestones(brute.accepted(source), n)


def test_monitor_over_several_triggers_equals_one_pass(spark):
    """Messages delivered in four files, one per trigger, in broker-time order."""
    source = data_dir("sf0.001")
    messages = read_messages(spark, source)
    times = sorted(r[0] for r in messages.select("broker_time").collect())
    bounds = [times[len(times) * k // 4] for k in (1, 2, 3)]
    work = new_work_dir(spark, "test-triggers")
    topic = f"{work}/topic"
    lower = None
    for upper in [*bounds, None]:
        part = messages
        if lower is not None:
            part = part.where(F.col("broker_time") >= F.lit(lower))
        if upper is not None:
            part = part.where(F.col("broker_time") < F.lit(upper))
        part.coalesce(1).write.mode("append").parquet(topic)
        lower = upper
    stream = monitor.message_stream(spark, topic, max_files_per_trigger=1)
    outputs = monitor.run_monitor(stream, f"{work}/out", f"{work}/checkpoint", n=40)
    batches = spark.read.parquet(outputs.path("totals")).select("batch_id").distinct().count()
    assert batches == 4
    rows = brute.accepted(source)
    assert [tuple(monitor.monitor_summary(spark, outputs).first())] == [brute.summary(rows)]
    milestones = monitor.monitor_table(spark, outputs, "milestones", monitor.MILESTONE_SCHEMA)
    assert sorted(tuple(r) for r in milestones.collect()) == _python_milestones(rows, 40)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_status_totals_match_python(spark, scale):
    source = data_dir(scale)
    totals = defaultdict(lambda: [0, Decimal("0.00"), 0])
    for r in brute.accepted(source):
        t = totals[r.get("order_status")]
        t[0] += 1
        t[1] += r["total_price"]
        t[2] += r["total_price"] >= brute.THRESHOLD
    want = sorted((k, n, brute.half_up(g, 2), h) for k, (n, g, h) in totals.items())
    got = sorted(tuple(r) for r in jobs.stream_status_totals(spark, source).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_stream_high_value_alerts_match_python(spark, scale):
    source = data_dir(scale)
    want = sorted((r["msg_partition"], r["msg_offset"], (r.get("order_id") or "")[:8] or None,
                   float(r["total_price"]))
                  for r in brute.accepted(source) if r["total_price"] >= brute.THRESHOLD)
    got = sorted((r.msg_partition, r.msg_offset, r.order_id_prefix, r.total_price)
                 for r in jobs.stream_high_value_alerts(spark, source).collect())
    assert got == want


def _first_and_last(rows):
    first, last = {}, {}
    for r in sorted((r for r in rows if r.get("order_id") is not None), key=_arrival):
        first.setdefault(r["order_id"], r)
        last[r["order_id"]] = r
    return first, last


@pytest.mark.parametrize("scale", SCALES)
def test_stream_dedup_summary_counts_first_delivery(spark, scale):
    source = data_dir(scale)
    first, _ = _first_and_last(brute.accepted(source))
    got = jobs.stream_dedup_summary(spark, source).collect()
    assert [tuple(got[0])] == [brute.summary(list(first.values()))]


@pytest.mark.parametrize("scale", SCALES)
def test_stream_latest_order_state_keeps_last_delivery(spark, scale):
    source = data_dir(scale)
    _, last = _first_and_last(brute.accepted(source))
    got = {r.order_id: (r.msg_partition, r.msg_offset, r.total_price)
           for r in jobs.stream_latest_order_state(spark, source).collect()}
    want = {k: (r["msg_partition"], r["msg_offset"], r["total_price"]) for k, r in last.items()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_stream_daily_gmv_equals_batch_grouping(spark, scale):
    source = data_dir(scale)
    acc = codec.accepted(read_messages(spark, source))
    want = (acc.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.round(F.sum("total_price"), 2).cast("double").alias("gmv")))
    got = jobs.stream_daily_gmv(spark, source)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_windowed_gmv_in_one_trigger_counts_everything(spark):
    """Within a single trigger the watermark has not advanced, so nothing is late yet."""
    source = data_dir("sf0.001")
    rows = [r for r in brute.accepted(source)
            if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
                            str(r.get("order_purchase_timestamp")))]
    hours = defaultdict(lambda: [0, Decimal("0.00")])
    for r in rows:
        h = hours[r["order_purchase_timestamp"][:13]]
        h[0] += 1
        h[1] += r["total_price"]
    got = jobs.stream_windowed_gmv_watermark(spark, source, step="20000 days").collect()
    assert {(r.window_start.strftime("%Y-%m-%d %H"), r.orders, r.gmv) for r in got} == {
        (k, n, brute.half_up(g, 2)) for k, (n, g) in hours.items()}


def test_windowed_gmv_in_steps_drops_late_messages_however_the_topic_is_stored(spark):
    source, work = data_dir("sf0.01"), new_work_dir(spark, "test-steps")
    step, hour, steps = dt.timedelta(days=60), dt.timedelta(hours=1), defaultdict(list)
    for r in brute.accepted(source):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", str(r.get("order_purchase_timestamp"))):
            steps[(r["broker_time"] - dt.datetime(1970, 1, 1)) // step].append(dt.datetime.fromisoformat(r["order_purchase_timestamp"]))
    hours, dropped, watermark = defaultdict(int), 0, dt.datetime(1970, 1, 1)
    for _, times in sorted(steps.items()):
        for t in times:
            start = t.replace(minute=0, second=0)
            hours[start] += start + hour > watermark
            dropped += start + hour <= watermark
        watermark = max([watermark, *(t - hour for t in times)])
    assert dropped > 0
    read_messages(spark, source).repartition(5).write.parquet(f"{work}/order_messages.parquet")
    got = jobs.stream_windowed_gmv_watermark(spark, work, step="60 days").collect()
    assert {r.window_start: r.orders for r in got} == {k: n for k, n in hours.items() if n}


def test_steps_of_a_backlog_keep_the_parallel_files_of_their_table(spark):
    """One trigger's messages lie in several files, so that no single task writes or reads them all."""
    work = new_work_dir(spark, "test-step-files")
    messages = read_messages(spark, data_dir("sf0.001")).repartition(4)
    streams = monitor.in_order_of_arrival(spark, messages, f"{work}/topic", "20000 days")
    assert len(streams) == 1
    assert len(list(pathlib.Path(work, "topic").glob("step=*/*.parquet"))) == 4


def test_windowed_gmv_drops_messages_behind_the_watermark(spark):
    """Later triggers move the watermark a day ahead; a message for a closed window is ignored.

    Spark drops a late row once it is behind the watermark the previous
    trigger ended with, so the late message comes two triggers after the jump.
    """
    source = data_dir("sf0.001")
    messages = read_messages(spark, source)
    work = new_work_dir(spark, "test-watermark")
    topic = f"{work}/topic"
    # Made-up messages for the test: one early window, two a day later, then a late one.
    texts = ['{"order_id":"a","order_purchase_timestamp":"2018-01-01 10:05:00","total_price":10}',
             '{"order_id":"b","order_purchase_timestamp":"2018-01-02 10:05:00","total_price":20}',
             '{"order_id":"c","order_purchase_timestamp":"2018-01-02 10:10:00","total_price":30}',
             '{"order_id":"d","order_purchase_timestamp":"2018-01-01 10:30:00","total_price":40}']
    schema = messages.schema
    for i, text in enumerate(texts):
        row = (0, i, dt.datetime(2018, 1, 3), bytearray(text.encode()))
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(topic)
    stream = monitor.message_stream(spark, topic, max_files_per_trigger=1)
    got = monitor.stream_windowed_gmv(stream, f"{work}/out", f"{work}/checkpoint").collect()
    assert {(r.window_start.strftime("%Y-%m-%d %H"), r.orders, r.gmv) for r in got} == {
        ("2018-01-01 10", 1, 10.0), ("2018-01-02 10", 2, 50.0)}


@pytest.mark.parametrize("scale", SCALES)
def test_stream_late_messages_match_python(spark, scale):
    source = data_dir(scale)
    want = set()
    for r in brute.accepted(source):
        ts = r.get("order_purchase_timestamp")
        try:
            purchase = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") if ts else None
        except (TypeError, ValueError):
            purchase = None
        if purchase is not None and (r["broker_time"] - purchase) > dt.timedelta(hours=1):
            want.add((r["msg_partition"], r["msg_offset"]))
    got = {(r.msg_partition, r.msg_offset) for r in jobs.stream_late_messages(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("job", ["stream_event_sink", "stream_high_value_alerts", "stream_late_messages",
                                 "stream_rejects", "stream_summary"])
def test_a_topic_table_of_several_files_gives_what_one_file_gives(spark, job):
    source, work = data_dir("sf0.001"), new_work_dir(spark, "test-parts")
    read_messages(spark, source).repartition(3).write.parquet(f"{work}/order_messages.parquet")
    got, want = (getattr(jobs, job)(spark, d) for d in (work, source))
    assert want.count() > 0
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_a_topic_table_without_files_gives_an_empty_result(spark):
    work = new_work_dir(spark, "test-no-files")
    pathlib.Path(work, "order_messages.parquet").mkdir(parents=True)
    assert jobs.stream_rejects(spark, work).count() == jobs.stream_event_sink(spark, work).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_event_sink_holds_each_accepted_message_once(spark, scale):
    source = data_dir(scale)
    got = sorted((r.msg_partition, r.msg_offset, _float(r.total_price))
                 for r in jobs.stream_event_sink(spark, source).collect())
    want = sorted((r["msg_partition"], r["msg_offset"], float(r["total_price"]))
                  for r in brute.accepted(source))
    assert got == want


def _deliver_in_two_parts(spark, source, work):
    """Write the topic's earlier half, return a function that delivers the rest."""
    messages = read_messages(spark, source)
    times = sorted(r[0] for r in messages.select("broker_time").collect())
    cut = times[len(times) // 2]
    topic = f"{work}/topic"
    messages.where(F.col("broker_time") < F.lit(cut)).write.mode("append").parquet(topic)

    def rest():
        messages.where(F.col("broker_time") >= F.lit(cut)).write.mode("append").parquet(topic)
    return topic, rest


def test_latest_order_state_resumes_without_losing_updates(spark):
    source = data_dir("sf0.001")
    work = new_work_dir(spark, "test-latest-restart")
    topic, rest = _deliver_in_two_parts(spark, source, work)
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    monitor.stream_latest_order_state(monitor.message_stream(spark, topic), out, checkpoint)
    rest()
    final = monitor.stream_latest_order_state(monitor.message_stream(spark, topic), out, checkpoint)
    _, last = _first_and_last(brute.accepted(source))
    got = {r.order_id: (r.msg_partition, r.msg_offset) for r in final.collect()}
    assert got == {k: (r["msg_partition"], r["msg_offset"]) for k, r in last.items()}


def test_event_sink_lands_each_message_once_across_a_restart(spark):
    source = data_dir("sf0.001")
    work = new_work_dir(spark, "test-sink-restart")
    topic, rest = _deliver_in_two_parts(spark, source, work)
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    monitor.stream_event_sink(monitor.message_stream(spark, topic), out, checkpoint)
    rest()
    events = monitor.stream_event_sink(monitor.message_stream(spark, topic), out, checkpoint)
    got = sorted((r.msg_partition, r.msg_offset) for r in events.collect())
    assert got == sorted((r["msg_partition"], r["msg_offset"]) for r in brute.accepted(source))
    run = monitor.run_folder(spark, out, checkpoint)  # where the resumed run keeps its results
    rejects = spark.read.parquet(f"{run}/rejects").collect()
    assert len(rejects) == sum(1 for m in brute.messages(source)
                               if brute.decode(m["value"])[1] is not None)
