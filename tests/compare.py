"""Row comparison helpers for checking Spark results against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

RAW_TABLES = ["customers", "sellers", "products", "category_names", "market_orders",
              "order_items", "order_payments", "order_reviews", "order_messages"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables of ``source_dir`` registered as views."""
    import duckdb
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(got, want, ordered: bool = False) -> tuple[bool, str]:
    """Compare two row lists as multisets (or sequences), with a small float tolerance."""
    g, w = normalise(got), normalise(want)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    if len(g) != len(w):
        return False, f"{len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                    return False, f"row {i}: {a} != {b}"
            elif x != y:
                return False, f"row {i}: {a} != {b}"
    return True, ""
