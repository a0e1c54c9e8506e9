"""Comparing result tables from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

from lessonbook.sources import schemas


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01"))) if value == value.quantize(Decimal("0.01")) else str(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=False))
    if isinstance(value, dict):
        return json.dumps(sorted([str(k), _norm(v)] for k, v in value.items()), default=str)
    if isinstance(value, list) and value and all(isinstance(v, tuple) and len(v) == 2 for v in value):
        return _norm(dict(value))
    if isinstance(value, (list, tuple)):
        return json.dumps([_norm(v) for v in value], default=str)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duckdb_connection(location: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table under ``location``, named as the table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.ALL:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    columns = table.column_names
    data = table.to_pylist()
    return columns, [tuple(_norm(r[c]) for c in columns) for r in data]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"{len(expected)} expected, {len(actual)} actual; missing {missing}; extra {extra}"
