"""Tables on the way: short lists to look rows up in, and results stored between steps."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import new_work_dir

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64


def few(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast if they measure at most BROADCAST_BYTES; longer lists are joined by a shuffle.

    The rows are read once for this, so pass a stored or cheap table.
    """
    sizes = [F.octet_length(F.col(c)) for c, kind in rows.dtypes if kind in ("string", "binary")]
    size = rows.agg(F.sum(reduce(add, [F.coalesce(s, F.lit(0)) for s in sizes], F.lit(_ROW_BYTES)))).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder and read back.

    For steps that build on each other again and again.  A checkpoint would keep the
    size that Spark had estimated for its plan, and joins multiply those estimates: after
    a few rounds the driver is busy with numbers of millions of digits.  A stored
    table has its real size, by which the next joins are planned.
    """
    path = new_work_dir(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
