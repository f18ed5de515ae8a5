"""Global positions and running totals over a total order, without a single-partition window.

A global ``row_number()`` or running ``sum()`` over an unpartitioned window
moves every row into one task.  Instead the rows are range-partitioned and
sorted by the order (``orderBy``), tagged with ``monotonically_increasing_id``
(partition index in the high bits, position within the partition in the low
bits), and checkpointed so that retries and later actions see the same
partitioning.  A small table of per-partition counts and sums -- one row per
partition, so its size is bounded by the partition count -- gives each
partition its starting offset.  The work stays spread over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _sorted_and_tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rowid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    return tagged.withColumns({
        "_part": F.shiftright("_rowid", 33),
        "_local": F.col("_rowid").bitwiseAND(F.lit(_LOW_BITS)),
    })


def add_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..N in the given total order (ties broken arbitrarily but stably).

    Column order of ``df`` is kept; ``name`` comes first.
    """
    columns = df.columns
    tagged = _sorted_and_tagged(df, order)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + F.col("_local") + 1).cast("long")
    return out.select(pos.alias(name), *[F.col(f"`{c}`") for c in columns])


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column],
                   position: str = "position") -> DataFrame:
    """Position plus cumulative sums of ``sums`` (name -> expression) in the given order.

    Each output row carries the totals over itself and every earlier row.
    Within a partition the running sum is a window over that partition only;
    earlier partitions contribute through the small offsets table.
    """
    tagged = _sorted_and_tagged(df.select("*", *[e.alias(f"_v_{k}") for k, e in sums.items()]), order)
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.sum(f"_s_{k}").over(before).alias(f"_o_{k}") for k in sums])
    within = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(F.broadcast(offsets), "_part")
    cols = [(F.col("_offset") + F.col("_local") + 1).cast("long").alias(position)]
    for k in sums:
        run = F.sum(f"_v_{k}").over(within)
        cols.append((F.coalesce(F.col(f"_o_{k}"), F.lit(0)) + run).alias(k))
    return joined.select(*cols, *[F.col(f"`{c}`") for c in df.columns])
