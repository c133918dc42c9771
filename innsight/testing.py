"""Helpers to compare a query's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from innsight.sources.schema import TABLES


def duckdb_rows(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables under ``path``, registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value):
    """A comparable form of one value: decimals and floats to rounded text."""
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value.to_integral() else format(value.normalize(), "f")
    if isinstance(value, float):
        return f"{value:.6f}"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def row_bag(rows) -> Counter:
    return Counter(tuple(normal(v) for v in row) for row in rows)


def bag_difference(spark_rows, sql_rows) -> tuple[list, list]:
    a, b = row_bag(spark_rows), row_bag(sql_rows)
    return list((a - b).elements())[:5], list((b - a).elements())[:5]
