"""Plain-Python versions of the message decoding and the stream totals.

They read the order messages with pyarrow and decode each value with the
standard ``json`` module, independently of the Spark codec, so the Spark
stream jobs can be checked against them row by row.
"""

from __future__ import annotations

import json
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

CENT = Decimal("0.01")
THRESHOLD = Decimal("500.00")


def messages(source_dir: str) -> list[dict]:
    table = pq.read_table(os.path.join(source_dir, "order_messages.parquet"))
    return table.to_pylist()


def _money(value) -> Decimal | None:
    """A JSON number or numeric string to the cent, half away from zero; None if unusable."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, Decimal)):
        return Decimal(value).quantize(CENT, ROUND_HALF_UP)
    if isinstance(value, str):
        try:
            return Decimal(value.strip()).quantize(CENT, ROUND_HALF_UP)
        except InvalidOperation:
            return None
    return None


def decode(value: bytes | None) -> tuple[dict | None, str | None]:
    """(fields, reject reason) of one message value."""
    if value is None:
        return None, "malformed"
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_float=Decimal)
    except (UnicodeDecodeError, ValueError):
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    if "total_price" in obj:
        price = _money(obj["total_price"])
        if price is None:
            return None, "bad_price"
    else:
        price = Decimal("0.00")
    out = dict(obj)
    out["total_price"] = price
    return out, None


def accepted(source_dir: str) -> list[dict]:
    """Accepted messages with their decoded fields and message columns."""
    rows = []
    for m in messages(source_dir):
        fields, reason = decode(m["value"])
        if reason is None:
            rows.append({**m, **fields})
    return rows


def half_up(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def summary(rows: list[dict]) -> tuple:
    """(total_orders, total_gmv, avg_order_value, high_value, high_value_pct) of accepted rows."""
    n = len(rows)
    gmv = sum((r["total_price"] for r in rows), Decimal("0.00"))
    high = sum(1 for r in rows if r["total_price"] >= THRESHOLD)
    if n == 0:
        return 0, 0.0, None, 0, None
    return (n, half_up(gmv, 2), half_up(gmv / n, 2), high,
            half_up(Decimal(high) * 100 / n, 1))
