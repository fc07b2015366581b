"""Row-multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = [
    "pms_export_lines", "staged_reservations", "competitor_rates", "hotel_master",
    "inventory_daily", "channel_map", "segment_map",
    "room_outages", "published_rates", "room_type_map", "board_map", "web_bookings",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        f = round(float(v), 6)
        return 0.0 if f == 0 else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> str | None:
    """Describe the first differences, or None when the row multisets are equal on the reference's columns."""
    missing = [c for c in duck_cols if c not in spark_cols]
    if missing:
        return f"columns missing from the Spark result: {missing}"
    idx = [spark_cols.index(c) for c in duck_cols]
    s = Counter(tuple(r[i] for i in idx) for r in spark_rows)
    d = Counter(duck_rows)
    if s == d:
        return None
    only_s = sorted((s - d).elements(), key=_key)[:limit]
    only_d = sorted((d - s).elements(), key=_key)[:limit]
    return (
        f"spark rows {sum(s.values())}, reference rows {sum(d.values())}\n"
        f"columns {duck_cols}\nonly in spark: {only_s}\nonly in reference: {only_d}"
    )
