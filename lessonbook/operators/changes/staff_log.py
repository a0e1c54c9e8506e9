"""Staff requests of a whole log, applied in the order in which they arrived.

Deletions come first, since they need no email: one succeeds when its caller is still
there and the instructor has no client at that moment. Then every other request knows
which staff it can still meet, and those that compete for an email form a group.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.operators.changes.arrival import KEPT, STORED, apply_in_order
from lessonbook.operators.changes.common import field, first_label, largest_id, moment, settle_frame
from lessonbook.operators.changes.patients import valid_requests
from lessonbook.operators.changes.users import CREATE_ROUTES, UPDATE_ROUTES, USER_COLUMNS
from lessonbook.operators.scope import INSTRUCTOR, MANAGER
from lessonbook.operators.validation import user_violations
from lessonbook.sources.requests import path_long


def caseloads(log: DataFrame, patients: DataFrame, gone: DataFrame) -> DataFrame:
    """Which instructor each client has ``since`` a seq and ``until`` another (null: to the end of the log)."""
    valid = settle_frame(valid_requests(log, "create", "update")[0].select("op", "id", "seq", "profissional_id"))
    edits = valid.where("op = 'update'").drop("op").join(patients.select("id"), "id", "left_semi")
    states = patients.select("id", F.lit(0).cast("bigint").alias("seq"), "profissional_id").unionByName(edits)
    # None of the requests can name a client that the log creates.
    created = valid.where("op = 'create'").select(
        "profissional_id", F.col("seq").alias("since"), F.lit(None).cast("bigint").alias("until"))
    following = F.lead("seq").over(Window.partitionBy("id").orderBy("seq"))
    return states.withColumn("next", following).join(gone, "id", "left").select(
        "profissional_id", F.col("seq").alias("since"), F.least("next", "gone_at").alias("until")).unionByName(created)


def staff_deletions(log: DataFrame, users: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outcome of each deletion, and ``id`` and ``gone_at`` of the staff that go."""
    named = log.where(F.col("route") == "instructor_delete").select("seq", "user_id", path_long("path_id1").alias("id"))
    busy = named.join(held.withColumnRenamed("profissional_id", "id"), "id").where(
        (F.col("since") < F.col("seq")) & F.coalesce(F.col("seq") < F.col("until"), F.lit(True))).groupBy("seq").agg(F.lit(True).alias("busy"))
    roles = users.groupBy("id").agg(F.min("role").alias("role"), F.lit(True).alias("known"))
    asked = settle_frame(named.join(busy, "seq", "left").join(roles.select("id", "known"), "id", "left").join(
        roles.select(F.col("id").alias("user_id"), F.col("role").alias("caller_role")), "user_id", "left"))
    possible = asked.where((F.col("caller_role") == MANAGER) & F.col("known") & F.col("busy").isNull())

    def goes(gone: DataFrame) -> DataFrame:
        callers = gone.select(F.col("id").alias("user_id"), F.col("gone_at").alias("caller_gone"))
        return settle_frame(possible.join(callers, "user_id", "left").where(
            F.coalesce(F.col("seq") <= F.col("caller_gone"), F.lit(True))).groupBy("id").agg(F.min("seq").alias("gone_at")))

    # Whether a caller is still there depends on earlier deletions only, so each turn settles at least the next of them.
    gone, before = goes(users.select("id", F.lit(None).cast("bigint").alias("gone_at")).limit(0)), None
    while before is None or not gone.exceptAll(before).isEmpty() or not before.exceptAll(gone).isEmpty():
        gone, before = goes(gone), gone
    ends = gone.withColumnRenamed("gone_at", "target_gone")
    callers = gone.select(F.col("id").alias("user_id"), F.col("gone_at").alias("caller_gone"))
    label = first_label(
        (~F.coalesce(F.col("caller_role") == MANAGER, F.lit(False)) | (F.col("seq") > F.col("caller_gone")), "forbidden"),
        (F.col("known").isNull() | (F.col("seq") > F.col("target_gone")), "not_found"), (F.col("busy"), "has_patients"), default="deleted")
    return asked.join(ends, "id", "left").join(callers, "user_id", "left").select("seq", label.alias("outcome")), gone


class Staff:
    """The staff that compete for some emails, as requests register and edit them."""

    def __init__(self) -> None:
        self.rows: dict[int, dict] = {}
        self.holders: dict[str, set[int]] = defaultdict(set)
        self.changed: set[int] = set()

    def put(self, row: dict) -> None:
        self.rows[row["id"]] = row
        self.holders[row["email"]].add(row["id"])

    def there(self, key: int, seq: int) -> bool:
        return key in self.rows and (self.rows[key]["gone_at"] is None or seq < self.rows[key]["gone_at"])

    def apply(self, request: dict) -> str:
        if request["refused"]:
            return request["refused"]
        key, seq, edits = request["id"], request["seq"], request["route"] in UPDATE_ROUTES
        if edits and not self.there(key, seq):
            return "not_found"
        if any(self.there(k, seq) for k in self.holders[request["email"]] - {key}):
            return "conflict"
        row = {**request, "gone_at": None}
        if edits:
            row = {**self.rows[key], **{c: request[c] for c in ("nome", "email", "updated_at")}}
            self.holders[self.rows[key]["email"]].discard(key)
        self.put(row)
        self.changed.add(key)
        return "updated" if edits else "inserted"

    def result(self) -> list[dict]:
        return [{**self.rows[k], "route": KEPT} for k in self.changed]


def replay_staff(log: DataFrame, users: DataFrame, patients: DataFrame, gone_patients: DataFrame,
                 as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The staff table after the log, and an outcome per staff request. Staff that the log registers get ids that it cannot name."""
    deletions, gone = staff_deletions(log, users, caseloads(log, patients, gone_patients))
    kind = log.where(F.col("route").isin(*CREATE_ROUTES, *UPDATE_ROUTES))
    bad = user_violations(kind).select("seq").distinct().withColumn("invalid", F.lit(True))
    callers = users.groupBy(F.col("id").alias("user_id")).agg(F.min("role").alias("role")).join(
        gone.withColumnRenamed("id", "user_id"), "user_id", "left").select("user_id", F.col("role").alias("caller_role"), "gone_at")
    edits, route = F.col("route").isin(*UPDATE_ROUTES), F.col("route")
    role = F.when(F.coalesce(F.col("seq") < F.col("gone_at"), F.lit(True)), F.col("caller_role"))
    forbidden = (route.isin("register", "instructor_create") & ~F.coalesce(role == MANAGER, F.lit(False))) | (
        (route == "staff_create") & role.isNull())
    stamp = moment(as_of)
    asked = settle_frame(kind.join(bad, "seq", "left").join(callers, "user_id", "left").select(
        "seq", "route", F.when(forbidden, "forbidden").when(F.col("invalid"), "invalid").alias("refused"),
        F.when(edits, path_long("path_id1")).otherwise(F.lit(largest_id(users)) + F.col("seq")).alias("id"),
        B.scalar_text(field("nome")).alias("nome"), B.scalar_text(field("email")).alias("email"),
        F.when(route == "register", B.text(field("role"))).otherwise(F.lit(INSTRUCTOR)).alias("role"),
        stamp.alias("created_at"), stamp.alias("updated_at")))
    stored = users.select(*USER_COLUMNS)
    by_id = stored.join(asked.select("id").distinct(), "id", "left_semi")
    by_email = stored.join(asked.select("email").distinct(), "email", "left_semi").select(*USER_COLUMNS)
    reached = by_id.unionByName(by_email).dropDuplicates(["id"]).join(gone, "id", "left").withColumn("route", F.lit(STORED))
    node = F.coalesce(F.xxhash64(F.lit("staff"), "id"), F.lit(0))
    rows = settle_frame(asked.unionByName(reached, allowMissingColumns=True).withColumns({"node": node, "pos": F.lit(0)}))
    links = rows.where("email is not null").select(F.col("node").alias("a"), F.xxhash64(F.lit("email"), "email").alias("b"))
    done = apply_in_order(rows, links, Staff)
    changed = done.where(route == KEPT).select(*USER_COLUMNS)
    table = stored.join(changed.select("id"), "id", "left_anti").unionByName(changed).join(gone, "id", "left_anti")
    return table.select(*USER_COLUMNS), done.where("outcome is not null").select("seq", "outcome").unionByName(deletions)
