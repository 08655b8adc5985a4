"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("locality_reports", "localities", "state_population", "report_lines")


def duckdb_over(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def rows_differ(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row sets, as messages; empty when they match."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
        sa, sb = set(map(_key, a)), set(map(_key, b))
        out += [f"only spark: {r}" for r in a if _key(r) not in sb][:limit]
        out += [f"only duckdb: {r}" for r in b if _key(r) not in sa][:limit]
        return out
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != duckdb {rb}")
            if len(out) >= limit:
                break
    return out
