"""Order-topic monitoring with Structured Streaming.

The topic is read with ``readStream`` -- from Kafka, or from a folder of
Parquet files holding the same (msg_partition, msg_offset, broker_time,
value) columns -- and every value is decoded by :mod:`souk.functions.codec`.
Rejected messages count nowhere; each delivery of an accepted message counts,
repeats included.

* Totals per status or per day, and the running summary, are streaming
  aggregates whose state lives in the checkpoint.
* Alerts, rejects and late-message flags are stateless appends to file sinks,
  whose commit log makes them exactly-once across restarts.
* Latest and first state per order are streaming ``max_by`` / ``min_by``
  aggregates keyed by order id; each trigger's changed keys are written to an
  upsert log under the trigger's batch id, so a retried trigger overwrites
  its own output.
* Milestones need arrival positions across triggers, so the monitor runs in
  ``foreachBatch``: each trigger numbers its messages in arrival order and
  adds the totals carried from earlier triggers, stored by batch id.

Every run stops once the available messages are drained (``availableNow``);
a fresh checkpoint recounts from the start, an existing one resumes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions import codec
from souk.functions.money import mean_money, money_out
from souk.plans.orders import HIGH_VALUE, is_high_value, summary_columns
from souk.operators.sequence import running_totals
from souk.session import path_exists
from souk.sources.raw import messages_schema

ARRIVAL = ["broker_time", "msg_partition", "msg_offset"]
MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "broker_time"]
EVENT_FIELDS = codec.DECODED_FIELDS


# What one trigger takes at most, so that a long backlog is worked off in steps.
TRIGGER_BYTES = 4 << 30
TRIGGER_MESSAGES = 20_000_000


# ------------------------------------------------------------------ sources

def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   whole: bool = False) -> DataFrame:
    """A stream of order messages from a folder of Parquet files; ``whole`` takes all that is there in one trigger."""
    reader = spark.readStream.schema(messages_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif not whole:
        reader = reader.option("maxBytesPerTrigger", str(TRIGGER_BYTES))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """A stream of order messages from a Kafka topic, from the earliest offset by default."""
    df = (spark.readStream.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic).option("startingOffsets", starting_offsets)
          .option("maxOffsetsPerTrigger", str(TRIGGER_MESSAGES)).load())
    return df.select(F.col("partition").cast("int").alias("msg_partition"),
                     F.col("offset").cast("long").alias("msg_offset"),
                     _wall_clock(F.col("timestamp")).alias("broker_time"), "value")


def table_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order_messages table of a source folder, read as a stream, be it one file or a folder of files."""
    # A stream takes the path of a single file only as a pattern, hence the braces.
    return message_stream(spark, f"{source_dir.rstrip('/')}/{{order_messages}}.parquet")


def in_order_of_arrival(spark: SparkSession, messages: DataFrame, topic_dir: str, step: str = "60 days") -> list[DataFrame]:
    """Stored messages as they once arrived: one stream for each ``step`` of broker time, earliest first.

    Run them one after another with the same checkpoint.  What each delivers depends
    on broker times only, never on how the stored files are laid out.  One parallel
    write copies the messages to ``topic_dir``, where a step is a folder of many files.
    """
    start = F.timestamp_diff("MICROSECOND", _epoch(), F.window("broker_time", step)["start"])
    messages.withColumn("step", start).write.partitionBy("step").parquet(topic_dir)
    stored = spark.read.schema(f"{MESSAGE_COLUMNS[0]} int, step long").parquet(topic_dir)
    steps = [row["step"] for row in stored.select("step").distinct().orderBy("step").collect()]
    return [message_stream(spark, f"{topic_dir}/step={n}", whole=True) for n in steps]


def accepted_stream(messages: DataFrame) -> DataFrame:
    """Accepted messages with their position, broker time and decoded fields."""
    return codec.accepted(messages, keep=MESSAGE_COLUMNS)


# -------------------------------------------------------------- batch forms

def alert_lines(accepted: DataFrame, threshold=HIGH_VALUE) -> DataFrame:
    """The monitor's text line for each accepted high-value message."""
    count_text = F.coalesce(F.col("item_count").cast("string"), F.lit("None"))
    line = F.concat(F.lit("⭐ High-value order: "),
                    F.coalesce(F.substring("order_id", 1, 8), F.lit("None")),
                    F.lit("... $"), F.col("total_price").cast("decimal(18,2)").cast("string"),
                    F.lit(" ("), count_text, F.lit(" items)"))
    return (accepted.where(is_high_value(F.col("total_price"), threshold))
            .select("msg_partition", "msg_offset", line.alias("line")))


def alerts_of(accepted: DataFrame, threshold=HIGH_VALUE) -> DataFrame:
    return accepted.where(is_high_value(F.col("total_price"), threshold)).select(
        "msg_partition", "msg_offset", F.substring("order_id", 1, 8).alias("order_id_prefix"),
        F.col("total_price").cast("double").alias("total_price"), "item_count")


def late_of(accepted: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Accepted messages whose broker time is more than ``lateness_seconds`` after purchase."""
    # Both times are wall-clock values without zone; their difference is exact in microseconds.
    micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"),
                              F.col("broker_time"))
    late = F.col("order_purchase_timestamp").isNotNull() & (micros > lateness_seconds * 1_000_000)
    return accepted.where(late).select(
        "msg_partition", "msg_offset", "order_id", "order_purchase_timestamp", "broker_time",
        F.floor(micros / 1_000_000).cast("long").alias("delay_seconds"))


# ------------------------------------------------------------ run helpers

def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_folder(spark: SparkSession, out: str, checkpoint: str) -> str:
    """The folder below ``out`` for the run that ``checkpoint`` belongs to.

    The run's id is stored with the checkpoint: a resumed run goes on in its own
    folder, and a fresh checkpoint starts an empty one, whatever ``out`` holds.
    """
    place = f"{checkpoint.rstrip('/')}/run_id"
    if not path_exists(spark, place):
        spark.createDataFrame([(uuid.uuid4().hex,)], "value string").write.text(place)
    return f"{out.rstrip('/')}/run-{spark.read.text(place).first()[0]}"


def append_to_files(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append a stateless stream to a Parquet file sink (exactly once via its commit log); returns all it holds."""
    _run(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    # The schema is given, since a topic without any file leaves none to infer it from.
    return stream.sparkSession.read.schema(stream.schema).parquet(out)


def aggregate_to_table(stream_agg: DataFrame, out: str, checkpoint: str) -> None:
    """Write a streaming aggregate's full result after each trigger (complete mode)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    _run(stream_agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def latest_result(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The result of the last trigger written by :func:`aggregate_to_table`."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(out)
    last = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == last).drop("batch_id")


def upsert_log(stream_agg: DataFrame, out: str, checkpoint: str) -> None:
    """Write each trigger's changed keys (update mode) under its batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    _run(stream_agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_upserted(spark: SparkSession, out: str, key: list[str], schema: str) -> DataFrame:
    """The keyed table an upsert log describes: the row of the latest batch per key."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(out)
    cols = [c for c in log.columns if c != "batch_id"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select("_r.*")


# --------------------------------------------------------- streaming jobs

SUMMARY_SCHEMA = ("total_orders bigint, total_gmv double, avg_order_value double, "
                  "high_value bigint, high_value_pct double")


def _summary_agg(accepted: DataFrame, threshold=HIGH_VALUE) -> DataFrame:
    return accepted.agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("gmv"),
                        F.count_if(is_high_value(F.col("total_price"), threshold)).alias("high"))


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The final summary row from exact totals (n, gmv, high); zeros when there are none."""
    spark = totals.sparkSession
    zero = spark.createDataFrame([(0, None, 0)], "n bigint, gmv decimal(28,2), high bigint")
    t = totals.select("n", F.col("gmv").cast("decimal(28,2)").alias("gmv"), "high")
    t = t.unionByName(zero).agg(F.sum("n").alias("n"), F.sum("gmv").alias("gmv"),
                                F.sum("high").alias("high"))
    return t.select(*summary_columns(F.col("n").cast("long"),
                                     F.coalesce(F.col("gmv"), F.lit(0).cast("decimal(28,2)")),
                                     F.col("high").cast("long")))


def stream_summary(messages: DataFrame, out: str, checkpoint: str,
                   threshold=HIGH_VALUE) -> DataFrame:
    """Running orders, GMV and high-value count; returns the final summary row."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    spark = messages.sparkSession
    aggregate_to_table(_summary_agg(accepted_stream(messages), threshold), out, checkpoint)
    return summary_from_totals(latest_result(spark, out, "n bigint, gmv decimal(28,2), high bigint"))


def stream_status_totals(messages: DataFrame, out: str, checkpoint: str,
                         threshold=HIGH_VALUE) -> DataFrame:
    """Running orders, GMV and high-value count per order status."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    spark = messages.sparkSession
    agg = accepted_stream(messages).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("gmv"),
        F.count_if(is_high_value(F.col("total_price"), threshold)).alias("high_value"))
    aggregate_to_table(agg, out, checkpoint)
    res = latest_result(spark, out, "order_status string, orders bigint, gmv decimal(28,2), "
                                    "high_value bigint")
    return res.select("order_status", "orders", money_out(F.col("gmv")).alias("gmv"), "high_value")


def stream_daily_gmv(messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Orders and GMV per purchase day; late messages count in their purchase day."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    spark = messages.sparkSession
    agg = accepted_stream(messages).groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("gmv"))
    aggregate_to_table(agg, out, checkpoint)
    res = latest_result(spark, out, "purchase_date date, orders bigint, gmv decimal(28,2)")
    return res.select("purchase_date", "orders", money_out(F.col("gmv")).alias("gmv"))


def stream_high_value_alerts(messages: DataFrame, out: str, checkpoint: str,
                             threshold=HIGH_VALUE) -> DataFrame:
    """One alert row per accepted high-value message, emitted once."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    return append_to_files(alerts_of(accepted_stream(messages), threshold), out, checkpoint)


def stream_rejects(messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Quarantine of undecodable messages and messages with an unusable price."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    return append_to_files(codec.rejects(messages), out, checkpoint)


def stream_late_messages(messages: DataFrame, out: str, checkpoint: str,
                         lateness_seconds: int = 3600) -> DataFrame:
    """Accepted messages that reached the broker more than ``lateness_seconds`` after purchase."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    return append_to_files(late_of(accepted_stream(messages), lateness_seconds), out, checkpoint)


EVENT_SINK_COLUMNS = MESSAGE_COLUMNS + EVENT_FIELDS


def stream_event_sink(messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Land accepted events in a table and rejects apart, exactly once across restarts."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    events = append_to_files(accepted_stream(messages).select(*EVENT_SINK_COLUMNS),
                             f"{out}/events", f"{checkpoint}/events")
    append_to_files(codec.rejects(messages), f"{out}/rejects", f"{checkpoint}/rejects")
    return events


def _arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


STATE_FIELDS = ["customer_id", "order_status", "order_purchase_timestamp", "item_count",
                "total_price", "total_freight", "msg_partition", "msg_offset"]
STATE_SCHEMA = ("order_id string, customer_id string, order_status string, "
                "order_purchase_timestamp timestamp_ntz, item_count bigint, "
                "total_price decimal(18,2), total_freight decimal(18,2), msg_partition int, "
                "msg_offset bigint")


def _per_order(messages: DataFrame, pick) -> DataFrame:
    acc = accepted_stream(messages).where(F.col("order_id").isNotNull())
    row = F.struct(*[F.col(c) for c in STATE_FIELDS])
    return acc.groupBy("order_id").agg(pick(row, _arrival_key()).alias("_r")).select(
        "order_id", "_r.*")


def stream_latest_order_state(messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Upsert each order's last message in arrival order into a table keyed by order id."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    upsert_log(_per_order(messages, F.max_by), out, checkpoint)
    return read_upserted(messages.sparkSession, out, ["order_id"], STATE_SCHEMA)


def stream_dedup_summary(messages: DataFrame, out: str, checkpoint: str,
                         threshold=HIGH_VALUE) -> DataFrame:
    """Summary counting only each order's first accepted message in arrival order."""
    out = run_folder(messages.sparkSession, out, checkpoint)
    upsert_log(_per_order(messages, F.min_by), out, checkpoint)
    first = read_upserted(messages.sparkSession, out, ["order_id"], STATE_SCHEMA)
    return summary_from_totals(_summary_agg(first, threshold))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of a zoned timestamp, without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def stream_windowed_gmv(messages: DataFrame | list[DataFrame], out: str, checkpoint: str,
                        window: str = "1 hour", watermark: str = "1 hour") -> DataFrame:
    """Hourly GMV windows on purchase time; messages later than the watermark are dropped.

    The watermark trails the latest purchase time seen by ``watermark``.  It moves
    after each trigger.  Within one trigger nothing is late, so a backlog has to be
    delivered in steps (:func:`in_order_of_arrival`), as a list of streams.
    """
    spark = SparkSession.active()
    out = run_folder(spark, out, checkpoint)
    for part in messages if isinstance(messages, list) else [messages]:
        upsert_log(_windowed(part, window, watermark), out, checkpoint)
    res = read_upserted(spark, out, ["window_start"],
                        "window_start timestamp_ntz, window_end timestamp_ntz, orders bigint, "
                        "gmv decimal(28,2)")
    return res.select("window_start", "window_end", "orders",
                      money_out(F.col("gmv")).alias("gmv")).orderBy("window_start")


def _windowed(messages: DataFrame, window: str, watermark: str) -> DataFrame:
    # Event time must be a zoned timestamp: read the wall-clock purchase time as
    # UTC, so windows and the watermark never depend on the session zone.
    acc = (accepted_stream(messages).where(F.col("order_purchase_timestamp").isNotNull())
           .withColumn("_event", F.timestamp_micros(
               F.timestamp_diff("MICROSECOND", _epoch(), F.col("order_purchase_timestamp"))))
           .withWatermark("_event", watermark))
    agg = acc.groupBy(F.window("_event", window).alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("gmv"))
    return agg.select(_wall_clock(F.col("w.start")).alias("window_start"),
                      _wall_clock(F.col("w.end")).alias("window_end"), "orders", "gmv")


def order_quiet_periods(messages: DataFrame, out: str, checkpoint: str, quiet_seconds: int = 10_800) -> DataFrame:
    """Pauses of the topic longer than ``quiet_seconds``, over all partitions and with rejected messages too.

    The stream keeps the first and last arrival of each time slot as long as a pause.
    Two messages further apart never share a slot, so every pause lies between the last
    arrival of one slot and the first of the next that has any.  Late messages only
    widen their slot: the result doesn't depend on how the stream is cut.
    """
    out = run_folder(messages.sparkSession, out, checkpoint)
    slots = messages.where(F.col("broker_time").isNotNull()).groupBy(F.window("broker_time", f"{quiet_seconds} seconds")).agg(
        F.min("broker_time").alias("first"), F.max("broker_time").alias("last"))
    aggregate_to_table(slots.select("first", "last"), out, checkpoint)
    busy = latest_result(messages.sparkSession, out, "first timestamp_ntz, last timestamp_ntz")
    pauses = busy.select(F.col("last").alias("quiet_from"), F.lead("first").over(Window.orderBy("first")).alias("quiet_until"))
    micros = F.timestamp_diff("MICROSECOND", F.col("quiet_from"), F.col("quiet_until"))
    return pauses.where(micros > quiet_seconds * 1_000_000).select(
        "quiet_from", "quiet_until", F.floor(micros / 1_000_000).cast("long").alias("quiet_seconds"))


# ------------------------------------------------------------ the monitor

@dataclass
class MonitorOutputs:
    """Where one monitor writes: rejects, alerts, milestones and carried totals."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


TOTALS_SCHEMA = "n bigint, gmv decimal(28,2), high bigint"


def _carried_totals(spark: SparkSession, outputs: MonitorOutputs, batch_id: int) -> tuple:
    """Totals after the last trigger before ``batch_id`` (zeros on the first)."""
    path = outputs.path("totals")
    if not path_exists(spark, path):
        return 0, None, 0
    t = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    row = t.orderBy(F.col("batch_id").desc()).limit(1).first()
    if row is None:
        return 0, None, 0
    return row["n"], row["gmv"], row["high"]


def monitor_batch(outputs: MonitorOutputs, n: int = 1000, threshold=HIGH_VALUE):
    """The foreachBatch function of the order monitor.

    Every output of trigger ``batch_id`` lands in its own ``batch_id=`` folder
    with overwrite, so a retried trigger replaces what it wrote before.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = codec.decode_messages(batch, keep=MESSAGE_COLUMNS).persist()
        try:
            part = f"batch_id={batch_id}"
            (decoded.where(F.col("rejected"))
             .select("msg_partition", "msg_offset", "value", "reason")
             .write.mode("overwrite").parquet(f"{outputs.path('rejects')}/{part}"))
            acc = decoded.where(~F.col("rejected")).drop("rejected", "reason", "value")
            alerts_of(acc, threshold).write.mode("overwrite").parquet(
                f"{outputs.path('alerts')}/{part}")
            prev_n, prev_gmv, prev_high = _carried_totals(spark, outputs, batch_id)
            prev_gmv_col = F.lit(prev_gmv if prev_gmv is not None else 0).cast("decimal(28,2)")
            run = running_totals(
                acc.select(*ARRIVAL, "total_price"),
                order=[F.col(c).asc_nulls_first() for c in ARRIVAL],
                sums={"_gmv": F.col("total_price"),
                      "_high": is_high_value(F.col("total_price"), threshold).cast("long")},
                position="_pos")
            total = F.col("_pos") + F.lit(prev_n)
            gmv = F.col("_gmv") + prev_gmv_col
            (run.where(total % n == 0)
             .select(total.cast("long").alias("total_orders"), money_out(gmv).alias("total_gmv"),
                     mean_money(gmv, total).alias("avg_order_value"),
                     (F.col("_high") + F.lit(prev_high)).cast("long").alias("high_value"))
             .write.mode("overwrite").parquet(f"{outputs.path('milestones')}/{part}"))
            t = acc.agg(F.count(F.lit(1)).alias("bn"), F.sum("total_price").alias("bgmv"),
                        F.count_if(is_high_value(F.col("total_price"), threshold)).alias("bh"))
            (t.select((F.col("bn") + F.lit(prev_n)).cast("long").alias("n"),
                      (F.coalesce(F.col("bgmv"), F.lit(0)) + prev_gmv_col)
                      .cast("decimal(28,2)").alias("gmv"),
                      (F.col("bh") + F.lit(prev_high)).cast("long").alias("high"))
             .write.mode("overwrite").parquet(f"{outputs.path('totals')}/{part}"))
        finally:
            decoded.unpersist()
    return process


def run_monitor(messages: DataFrame, out: str, checkpoint: str, n: int = 1000,
                threshold=HIGH_VALUE) -> MonitorOutputs:
    """Consume the stream until drained: rejects, alerts, milestones and totals."""
    outputs = MonitorOutputs(run_folder(messages.sparkSession, out, checkpoint))
    _run(messages.writeStream.foreachBatch(monitor_batch(outputs, n, threshold)), checkpoint)
    return outputs


def monitor_summary(spark: SparkSession, outputs: MonitorOutputs) -> DataFrame:
    """The final summary from the totals of the monitor's last trigger."""
    path = outputs.path("totals")
    if not path_exists(spark, path):
        return summary_from_totals(spark.createDataFrame([], TOTALS_SCHEMA))
    return summary_from_totals(latest_result(spark, path, TOTALS_SCHEMA))


def monitor_table(spark: SparkSession, outputs: MonitorOutputs, name: str, schema: str) -> DataFrame:
    path = outputs.path(name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


RUN_SCHEMA = "run int, new_accepted bigint, new_rejected bigint, total_orders bigint, total_gmv double, high_value bigint"


def run_and_log(messages: DataFrame, out: str, checkpoint: str, n: int = 1000, threshold=HIGH_VALUE) -> DataFrame:
    """Run the monitor as a scheduled job: take up what is new since the last run, log it, and return the log.

    The log has a row for each run with this checkpoint: what it accepted and
    rejected, and the totals so far.  A run that finds nothing is logged as well.  What
    a run handled before it was cut short shows in the next one.  A fresh checkpoint
    starts a new log and counts from the start.
    """
    spark = messages.sparkSession
    outputs = run_monitor(messages, out, checkpoint, n, threshold)
    place = outputs.path("runs")
    log = spark.read.schema(RUN_SCHEMA).parquet(place) if path_exists(spark, place) else spark.createDataFrame([], RUN_SCHEMA)
    runs, accepted, rejected = log.agg(F.count(F.lit(1)), F.coalesce(F.sum("new_accepted"), F.lit(0)), F.coalesce(F.sum("new_rejected"), F.lit(0))).first()
    all_rejected = monitor_table(spark, outputs, "rejects", "value binary").count()
    entry = monitor_summary(spark, outputs).select(
        F.lit(runs + 1).alias("run"), (F.col("total_orders") - accepted).alias("new_accepted"),
        F.lit(all_rejected - rejected).cast("bigint").alias("new_rejected"), "total_orders", "total_gmv", "high_value")
    entry.write.mode("overwrite").parquet(f"{place}/part-of-run={runs + 1}")
    return spark.read.schema(RUN_SCHEMA).parquet(place).select("run", "new_accepted", "new_rejected", "total_orders", "total_gmv", "high_value")


MILESTONE_SCHEMA = "total_orders bigint, total_gmv double, avg_order_value double, high_value bigint"
