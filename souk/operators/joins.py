"""Joins whose result repeats rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiply_by_matches(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Repeat each fact row once per ``dim`` row with its ``key`` (once if none match).

    This is a left join against the id column of ``dim``.  Only ids that repeat
    in ``dim`` matter, so the join is against those ids and their counts; Spark
    picks its strategy from their measured size while the query runs.
    """
    repeats = (dim.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
               .where(F.col("_copies") > 1))
    joined = fact.join(repeats, key, "left")
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
            .drop("_copies", "_copy").select(*fact.columns))
