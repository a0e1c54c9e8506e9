"""Daily use and failures of the API, per route."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.operators import validation
from lessonbook.operators.checkin import utc_day
from lessonbook.operators.requests import access_decisions
from lessonbook.sources.requests import parse_requests

DEVICE_ROUTES = "/api/biometric/"
ID_SEGMENT = "^[0-9]+$"


def route_of(path: Column) -> Column:
    """The path without its query, ids replaced by ``{id}``.

    An id is a segment of digits only; on device routes also the segment
    after one, which is a credential id.
    """
    parts = F.split(F.substring_index(path, "?", 1), "/")

    def shown(part: Column, i: Column) -> Column:
        after_id = path.startswith(DEVICE_ROUTES) & (i > 0) & (part != "") & F.coalesce(
            F.get(parts, i - 1).rlike(ID_SEGMENT), F.lit(False))
        return F.when(part.rlike(ID_SEGMENT) | after_id, F.lit("{id}")).otherwise(part)

    return F.array_join(F.transform(parts, shown), "/")


def invalid_requests(request_log: DataFrame) -> DataFrame:
    """The seq of every request whose body breaks a rule of its form, once each."""
    log = parse_requests(request_log)
    checks = [validation.patient_violations, validation.attendance_violations, validation.evolution_violations,
              validation.user_violations]
    return reduce(DataFrame.unionByName, [check(log).select("seq") for check in checks]).distinct()


def api_requests_daily(request_log: DataFrame, users: DataFrame, patients: DataFrame, attendance: DataFrame,
                       evolutions: DataFrame) -> DataFrame:
    """Per UTC day, method and route: requests, callers, and how many were malformed, forbidden or aimed at nothing."""
    decisions = access_decisions(request_log, users, patients, attendance, evolutions)
    invalid = invalid_requests(request_log).withColumn("invalid", F.lit(True))
    requests = request_log.select(
        "seq", utc_day(F.col("ts")).alias("day"), "method", route_of(F.col("path")).alias("route"), "user_id")
    return requests.join(decisions, "seq", "left").join(invalid, "seq", "left").groupBy(
        "day", "method", "route").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("callers"),
        F.count("invalid").alias("invalid"), F.count_if(F.col("decision") == "forbidden").alias("forbidden"),
        F.count_if(F.col("decision") == "not_found").alias("not_found"))
