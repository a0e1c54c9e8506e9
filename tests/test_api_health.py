"""Daily API figures on a small made-up log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lessonbook.operators.api_health import api_requests_daily, route_of
from tests.builders import table


def test_route_of(spark):
    paths = {
        "/api/patients/12?limit=5": "/api/patients/{id}",
        "/api/attendance/3/attendance/44": "/api/attendance/{id}/attendance/{id}",
        "/api/biometric/7/aB-9_x": "/api/biometric/{id}/{id}",
        "/api/biometric/7/": "/api/biometric/{id}/",
        "/api/Patients/abc": "/api/Patients/abc",
        "/api/biometric/register/complete": "/api/biometric/register/complete",
    }
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    assert {r.path: r.route for r in df.select("path", route_of(F.col("path")).alias("route")).collect()} == paths


def test_requests_are_counted_per_day_and_route(spark):
    def at(day, hour):
        return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)

    def row(seq, ts, user, method, path, body=None):
        return {"seq": seq, "ts": ts, "user_id": user, "method": method, "path": path, "body": body}

    log = table(spark, "request_log", [
        row(1, at(1, 23), 1, "GET", "/api/patients/5"),
        row(2, at(1, 23), 2, "GET", "/api/patients/5?x=1"),
        row(3, at(1, 1), 2, "GET", "/api/patients/99"),
        row(4, at(2, 0), 1, "PUT", "/api/patients/99", "{broken"),
        row(5, at(2, 0), None, "POST", "/api/patients", "{}"),
    ])
    users = table(spark, "users", [{"id": 1, "nome": "A", "role": "gestor"},
                                   {"id": 2, "nome": "B", "role": "profissional"}])
    patients = table(spark, "patients", [{"id": 5, "profissional_id": 1}])
    out = api_requests_daily(log, users, patients, table(spark, "attendance", []), table(spark, "evolutions", []))
    got = {(r.day.day, r.method, r.route): tuple(r)[3:] for r in out.collect()}
    # requests, callers, invalid, forbidden, not_found
    assert got == {
        (1, "GET", "/api/patients/{id}"): (3, 2, 0, 1, 1),
        (2, "PUT", "/api/patients/{id}"): (1, 1, 1, 0, 1),
        (2, "POST", "/api/patients"): (1, 0, 1, 1, 0),
    }
