"""The API request log as typed routes.

Each logged request is matched once against the API's route patterns, which
gives its route name and path ids; its body is parsed once as JSON. Every
request-driven job starts from this table, so the log is scanned and parsed
in a single projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.body import try_cast
from lessonbook.functions import body as B

# (route name, HTTP method, path pattern). Groups 1 and 2 capture path ids.
ROUTES = [
    ("patient_create", "POST", r"^/api/patients/?$"),
    ("patient_read", "GET", r"^/api/patients/(\d+)$"),
    ("patient_update", "PUT", r"^/api/patients/(\d+)$"),
    ("patient_delete", "DELETE", r"^/api/patients/(\d+)$"),
    ("drop_in", "POST", r"^/api/attendance/avulso/?$"),
    ("makeup_settle", "POST", r"^/api/attendance/resolve-reposto/?$"),
    ("attendance_create", "POST", r"^/api/attendance/(\d+)/attendance/?$"),
    ("attendance_update", "PUT", r"^/api/attendance/(\d+)/attendance/(\d+)$"),
    ("attendance_delete", "DELETE", r"^/api/attendance/(\d+)/attendance/(\d+)$"),
    ("evolution_create", "POST", r"^/api/evolution/(\d+)/evolutions/?$"),
    ("evolution_update", "PUT", r"^/api/evolution/(\d+)/evolutions/(\d+)$"),
    ("evolution_delete", "DELETE", r"^/api/evolution/(\d+)/evolutions/(\d+)$"),
    ("register", "POST", r"^/api/auth/register/?$"),
    ("staff_create", "POST", r"^/api/users/?$"),
    ("instructor_create", "POST", r"^/api/users/professionals/?$"),
    ("staff_update", "PUT", r"^/api/users/(\d+)$"),
    ("instructor_update", "PUT", r"^/api/users/professionals/(\d+)$"),
    ("instructor_delete", "DELETE", r"^/api/users/professionals/(\d+)$"),
    ("credential_register", "POST", r"^/api/biometric/register/complete/?$"),
    ("credential_delete", "DELETE", r"^/api/biometric/(\d+)/([^/?]+)$"),
]


def _route_columns(method: Column, path: Column) -> tuple[Column, Column, Column]:
    route = F.lit(None).cast("string")
    id1 = F.lit(None).cast("string")
    id2 = F.lit(None).cast("string")
    for name, verb, pattern in reversed(ROUTES):
        hit = (method == verb) & path.rlike(pattern)
        route = F.when(hit, F.lit(name)).otherwise(route)
        groups = pattern.count("(")
        id1 = F.when(hit, F.regexp_extract(path, pattern, 1) if groups >= 1 else F.lit(None)).otherwise(id1)
        id2 = F.when(hit, F.regexp_extract(path, pattern, 2) if groups >= 2 else F.lit(None)).otherwise(id2)
    return route, id1, id2


def parse_requests(request_log: DataFrame) -> DataFrame:
    """The log with ``route``, ``path_id1``/``path_id2`` (text), ``doc`` (variant body)
    and ``is_object`` (the body is a JSON object)."""
    route, id1, id2 = _route_columns(F.col("method"), F.col("path"))
    doc = B.parse(F.col("body"))
    return B.admit_repeated_keys(request_log).select(
        "*", route.alias("route"), id1.alias("path_id1"), id2.alias("path_id2"), doc.alias("doc"),
    ).withColumn("is_object", B.is_object(F.col("doc")))


def path_long(col: str) -> Column:
    """A path id as bigint; null when it does not fit."""
    return try_cast(F.col(col), "bigint")
