"""Small studio tables built in tests from dicts; missing columns are null."""

from __future__ import annotations

import datetime as dt
import json

from lessonbook.sources import schemas
from lessonbook.sources.requests import parse_requests

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    schema = schemas.ALL[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def requests(spark, rows):
    """rows: (seq, user_id, method, path, body) with body a dict (dumped to JSON) or raw text."""
    data = []
    for seq, user, method, path, body in rows:
        text = json.dumps(body) if isinstance(body, (dict, list)) else body
        data.append({"seq": seq, "ts": TS, "user_id": user, "method": method, "path": path, "body": text})
    return parse_requests(table(spark, "request_log", data))


def by_key(df, key="id"):
    return {r[key]: r.asDict() for r in df.collect()}


def labels(df):
    return sorted((r.seq, r.outcome) for r in df.collect())
