"""Publishing order events to the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.sequence import add_position
from souk.session import path_exists


def publish_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send each row's ``value`` as one message without a key."""
    (values.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def publish_files(values: DataFrame, path: str, partitions: int = 3) -> None:
    """Append each row's ``value`` as one message to a folder topic of Parquet files.

    Messages go round the topic's partitions in turn.  Offsets continue without
    gaps from those already there, and all messages of one call get the time of
    the call.  A folder topic is what :func:`souk.streaming.monitor.message_stream`
    reads.
    """
    spark = values.sparkSession
    before = spark.read.parquet(path).count() if path_exists(spark, path) else 0
    numbered = add_position(values.select(F.col("value").cast("binary").alias("value")), [F.col("value")], "_n")
    place = F.col("_n") - 1 + F.lit(before)
    now = F.timestamp_add("MICROSECOND", F.unix_micros(F.current_timestamp()), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    (numbered.select((place % partitions).cast("int").alias("msg_partition"),
                     F.floor(place / partitions).cast("long").alias("msg_offset"),
                     now.alias("broker_time"), "value").write.mode("append").parquet(path))
