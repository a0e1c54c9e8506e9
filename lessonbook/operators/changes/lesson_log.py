"""Attendance requests of a whole log, applied in the order in which they arrived.

Whether a request succeeds may depend on any earlier one: an edit frees one day and
takes another, a deletion reopens a make-up that a later request settles. Requests
that can touch the same lesson or the same day of a client form a group.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.operators.changes.arrival import DELETED, KEPT, STORED, apply_in_order
from lessonbook.operators.changes.attendance import SETTLEMENT_NOTE, notes_or_empty, relink, with_faults
from lessonbook.operators.changes.common import (
    Change, exists_flag, field, keep_extreme, largest_id, moment, settle_frame,
)
from lessonbook.sources.requests import path_long
from lessonbook.sources.schemas import ATTENDANCE_OUT

ROUTES = ["attendance_create", "attendance_update", "attendance_delete", "drop_in", "makeup_settle"]


def lesson_requests(log: DataFrame) -> DataFrame:
    """The attendance requests with typed fields; a drop-in request gives a row per distinct client that it lists.

    ``lesson`` is the record that a request edits, deletes or settles, ``target`` the record that repays a make-up.
    """
    route, notes, existing = F.col("route"), field("notes"), field("existingAttendanceId")
    drop_in, settles = route == "drop_in", route == "makeup_settle"
    listed = with_faults(log, ROUTES).select("*", F.posexplode_outer(F.when(drop_in, B.string_array(field("patient_ids")))))
    day = B.day_prefix(F.when(settles, field("presentDate")).otherwise(field("date")))
    gives_target = settles & ~B.is_missing(existing)
    typed = listed.select(
        "seq", "route", F.coalesce("pos", F.lit(0)).alias("pos"), day.alias("date"), gives_target.alias("gives_target"),
        F.when(route == "attendance_create", path_long("path_id1")).when(drop_in, B.whole_number(F.col("col")))
        .when(settles, B.whole_number(field("presentPatientId"))).alias("patient_id"),
        F.when(settles, B.whole_number(field("makeupId")))
        .when(route.isin("attendance_update", "attendance_delete"), path_long("path_id2")).alias("lesson"),
        F.when(gives_target, B.whole_number(existing)).alias("target"),
        F.when(drop_in | settles, F.lit("present")).otherwise(B.text(field("status"))).alias("status"),
        F.when(settles, F.lit(SETTLEMENT_NOTE)).when(~drop_in, notes_or_empty())
        .when(~B.is_null(notes), B.scalar_text(notes)).alias("notes"),
        F.when(drop_in, B.exact_decimal(field("valor"), "decimal(10,2)")).alias("valor"),
        ((route != "attendance_delete") & (F.coalesce("_invalid", F.lit(False)) | (day.isNull() & ~gives_target)
                                           | (drop_in & F.col("pos").isNull()))).alias("invalid"))
    return keep_extreme(typed, ["seq", "patient_id"], highest=False, order="pos")


def _lesson(key: str) -> Column:
    return F.when(F.col(key).isNotNull(), F.xxhash64(F.lit("lesson"), F.col(key)))


def _day(patient: str, date: str) -> Column:
    return F.when(F.col(patient).isNotNull() & F.col(date).isNotNull(), F.xxhash64(F.lit("day"), F.col(patient), F.col(date)))


class Lessons:
    """The lessons that one group of requests can reach, as the requests change them."""

    def __init__(self) -> None:
        self.rows: dict[int, dict] = {}
        self.days: dict[tuple, set[int]] = defaultdict(set)
        self.changed: dict[int, bool] = {}

    def put(self, row: dict) -> None:
        self.rows[row["id"]] = row
        if row["patient_id"] is not None:
            self.days[row["patient_id"], row["date"]].add(row["id"])

    def change(self, row: dict, **values: object) -> None:
        self.days[row["patient_id"], row["date"]].discard(row["id"])
        self.put({**row, **values})
        self.changed[row["id"]] = True

    @staticmethod
    def has_client(request: dict) -> bool:
        return bool(request["known"]) and (request["gone_at"] is None or request["seq"] < request["gone_at"])

    def find(self, key: int | None, seq: int) -> dict | None:
        """The lesson, unless it or its client is gone."""
        row = self.rows.get(key)
        return row if row and (row["gone_at"] is None or seq < row["gone_at"]) else None

    def on_day(self, request: dict, tipo: str) -> dict | None:
        keys = [k for k in self.days[request["patient_id"], request["date"]] if self.rows[k]["tipo"] == tipo]
        return self.rows[min(keys)] if keys else None

    def create(self, request: dict, tipo: str, **values: object) -> None:
        self.change({**request, "tipo": tipo, "reposto": False, **values})

    def apply(self, request: dict) -> str:
        """Apply one request; returns its outcome."""
        route, seq = request["route"], request["seq"]
        if request["invalid"]:
            return "invalid"
        if route in ("attendance_create", "drop_in"):
            if not self.has_client(request):
                return "not_found"
            if route == "drop_in" and (row := self.on_day(request, "avulso")):
                self.change(row, valor=request["valor"], notes=request["notes"])
                return "updated"
            if route == "attendance_create" and self.days[request["patient_id"], request["date"]]:
                return "conflict"
            self.create(request, "avulso" if route == "drop_in" else "regular")
            return "inserted"
        row = self.find(request["lesson"], seq)
        if route == "makeup_settle":
            return self.settle(request, row)
        if row is None:
            return "not_found"
        if route == "attendance_update":
            if row["patient_id"] is not None and self.days[row["patient_id"], request["date"]] - {row["id"]}:
                return "conflict"
            self.change(row, **{c: request[c] for c in ("date", "status", "notes")})
            return "updated"
        self.days[row["patient_id"], row["date"]].discard(row["id"])
        del self.rows[row["id"]]
        self.changed[row["id"]] = False
        if origin := self.rows.get(row["makeup_origin_id"]):
            self.change(origin, reposto=False)
        return "deleted"

    def settle(self, request: dict, owed: dict | None) -> str:
        """Repay a make-up with the given lesson, else the client's regular lesson of that day, else a new one."""
        target = self.find(request["target"], request["seq"]) if request["gives_target"] else self.on_day(request, "regular")
        if owed is None or owed["status"] != "makeup" or owed["reposto"] or (
                target is None and (request["gives_target"] or not self.has_client(request))):
            return "rejected"
        self.change(owed, reposto=True)
        if target:
            self.change(self.rows[target["id"]], status="present", makeup_origin_id=owed["id"])
        else:
            self.create(request, "regular", makeup_origin_id=owed["id"])
        return "settled"

    def result(self) -> list[dict]:
        """The changed lessons as they are now, and the ids of those deleted."""
        return [{**self.rows[k], "route": KEPT} if kept else {"id": k, "route": DELETED} for k, kept in self.changed.items()]


def reachable(requests: DataFrame, attendance: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests with ``owner``, the client of their lesson, and the stored lessons that they can reach."""
    stored = attendance.select(*ATTENDANCE_OUT)
    named = requests.select(F.explode(F.array("lesson", "target")).alias("id")).where("id is not null").distinct()
    by_id = settle_frame(stored.join(named, "id", "left_semi"))
    owned = settle_frame(requests.join(by_id.groupBy(F.col("id").alias("lesson")).agg(F.min("patient_id").alias("owner")), "lesson", "left"))
    days = owned.select(F.coalesce("patient_id", "owner").alias("patient_id"), "date").dropna().distinct()
    # Deleting a lesson that repaid a make-up reopens the make-up.
    origins = by_id.select(F.col("makeup_origin_id").alias("id")).dropna().distinct()
    rows = by_id.unionByName(stored.join(days, ["patient_id", "date"], "left_semi").select(*ATTENDANCE_OUT)).unionByName(
        stored.join(origins, "id", "left_semi"))
    return owned, settle_frame(rows.dropDuplicates(["id"]))


def replay_lessons(log: DataFrame, patients: DataFrame, attendance: DataFrame, gone: DataFrame,
                   as_of: dt.datetime) -> tuple[Change, DataFrame]:
    """What the log does to the stored lessons, and an outcome per request (per client for drop-ins).

    ``gone`` has the ``id`` of each client that the log deletes, and ``gone_at``, the seq of the deletion. The
    lessons that these clients leave behind stay in the table; deleting the client removes them.
    """
    requests, rows = reachable(lesson_requests(log), attendance)
    to_day = _day("owner", "date")
    links = requests.select(_lesson("lesson").alias("a"), F.when(F.col("route") == "attendance_update", to_day).when(
        F.col("gives_target"), _lesson("target")).otherwise(_day("patient_id", "date")).alias("b")).unionByName(
        rows.select(_lesson("id").alias("a"), F.explode(F.array(_day("patient_id", "date"), _lesson("makeup_origin_id"))).alias("b")))
    stride = (requests.agg(F.max("pos")).first()[0] or 0) + 1
    ends = gone.withColumnRenamed("id", "patient_id")
    known = exists_flag(patients, "id", "known").withColumnRenamed("id", "patient_id")
    # A request brings the id that a lesson gets if it creates one.
    new_id = (F.lit(largest_id(attendance)) + F.col("seq") * stride + F.col("pos")).alias("id")
    asked = requests.select("*", new_id, moment(as_of).alias("created_at"), F.coalesce(
        _lesson("lesson"), _day("patient_id", "date"), F.col("seq")).alias("node")).join(known, "patient_id", "left")
    every = asked.unionByName(rows.select("*", F.lit(STORED).alias("route"), _lesson("id").alias("node")), allowMissingColumns=True)
    done = apply_in_order(every.join(ends, "patient_id", "left").select(
        "node", "seq", "pos", "route", "invalid", "known", "gone_at", "lesson", "target", "gives_target", *ATTENDANCE_OUT), links, Lessons)
    kept, deleted = done.where(F.col("route") == KEPT).select(*ATTENDANCE_OUT), done.where(F.col("route") == DELETED).select("id")
    # Links of stored lessons to deleted ones clear; those changed here are looked at as they are now.
    now = Change(attendance.select(*ATTENDANCE_OUT), kept, kept.select("id").unionByName(deleted)).table()
    unlinked = relink(now, deleted)
    rows_now = kept.join(unlinked, "id", "left_anti").select(*ATTENDANCE_OUT).unionByName(unlinked)
    return (Change(attendance, rows_now, rows_now.select("id").unionByName(deleted)),
            done.where("outcome is not null").select("seq", "outcome"))
