"""Change jobs: apply the request log's writes to the stored tables in batch.

Each job publishes the new table(s) and one outcome per request, then
returns the new table the job is about.

Attendance and progress notes are kept by month. ``store`` names a folder in
which an earlier batch left these tables; a job then reads them from there and
rewrites only the months that its requests touch. Without it, a job lays out the
table under ``location`` by month in a new folder, for later batches to go on from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lessonbook.operators.changes import attendance, credentials, evolutions, patients, stored, users
from lessonbook.operators.changes.common import Change
from lessonbook.plans import defaults as d
from lessonbook.session import run_folder
from lessonbook.sources.requests import parse_requests
from lessonbook.sources.sinks import publish, publish_many
from lessonbook.sources.tables import StudioTables

BY_MONTH = ("attendance", "evolutions")


def _load(spark: SparkSession, location: str, store: str | None = None) -> tuple[StudioTables, DataFrame]:
    """The stored tables, those kept by month from ``store`` if it has them, and the parsed request log."""
    t = StudioTables(spark, location)
    if store:
        t = t.replace(**{name: stored.read_table(spark, f"{store}/{name}") for name in BY_MONTH})
    return t, parse_requests(t.request_log)


def _publish(spark: SparkSession, job: str, table_name: str, table: DataFrame, result: DataFrame) -> DataFrame:
    return publish_many(spark, job, {table_name: table, "outcomes": result})[table_name]


def _store(spark: SparkSession, job: str, table: str, change: Change, result: DataFrame | None,
           store: str | None) -> DataFrame:
    """Publish the outcomes, then apply ``change`` to the table by month in ``store`` or in a new folder."""
    folder = run_folder(spark, job)
    if result is not None:
        publish(spark, result, job, "outcomes", folder=folder)
    path = f"{store or folder}/{table}"
    if store:
        stored.apply_change(spark, path, change)
    else:
        stored.create_table(change.table(), path)
    return stored.read_table(spark, path)


def start_store(spark: SparkSession, location: str, store: str) -> None:
    """Lay out attendance and progress notes by month in the new folder ``store``."""
    t = StudioTables(spark, location)
    for name in BY_MONTH:
        stored.create_table(getattr(t, name), f"{store}/{name}")


def insert_patients(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF) -> DataFrame:
    t, log = _load(spark, location)
    return _publish(spark, "insert_patients", "patients", *patients.insert_patients(log, t.patients, as_of))


def update_patients(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF) -> DataFrame:
    t, log = _load(spark, location)
    return _publish(spark, "update_patients", "patients", *patients.update_patients(log, t.patients, as_of))


def delete_patients(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Deletes patients with their attendance, notes and credentials; returns the new attendance."""
    job = "delete_patients"
    t, log = _load(spark, location, store)
    changes, result = patients.delete_patients(log, t.patients, t.attendance, t.evolutions, t.biometric_credentials)
    small = {name: changes[name].table() for name in ("patients", "biometric_credentials")}
    publish_many(spark, job, {**small, "webauthn_challenges": t.webauthn_challenges})
    _store(spark, job, "evolutions", changes["evolutions"], None, store)
    return _store(spark, job, "attendance", changes["attendance"], result, store)


def insert_attendance(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF,
                      store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    return _store(spark, "insert_attendance", "attendance",
                  *attendance.insert_attendance.change(log, t.patients, t.attendance, as_of), store)


def update_attendance(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    return _store(spark, "update_attendance", "attendance",
                  *attendance.update_attendance.change(log, t.attendance), store)


def delete_attendance(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    return _store(spark, "delete_attendance", "attendance",
                  *attendance.delete_attendance.change(log, t.attendance), store)


def upsert_drop_ins(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF,
                    store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    return _store(spark, "upsert_drop_ins", "attendance",
                  *attendance.upsert_drop_ins.change(log, t.patients, t.attendance, as_of), store)


def resolve_makeups(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF,
                    store: str | None = None) -> DataFrame:
    """Settles make-ups; both effects land in one attendance table, published once."""
    t, log = _load(spark, location, store)
    return _store(spark, "resolve_makeups", "attendance",
                  *attendance.resolve_makeups.change(log, t.attendance, as_of), store)


def insert_evolutions(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF,
                      store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    return _store(spark, "insert_evolutions", "evolutions",
                  *evolutions.insert_evolutions.change(log, t.patients, t.users, t.evolutions, as_of), store)


def update_evolutions(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF,
                      store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    return _store(spark, "update_evolutions", "evolutions",
                  *evolutions.update_evolutions.change(log, t.evolutions, as_of), store)


def patch_evolutions_legacy(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF,
                            store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    change = evolutions.patch_evolutions_legacy(log, t.evolutions, as_of)
    return _store(spark, "patch_evolutions_legacy", "evolutions", change, None, store)


def delete_evolutions(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    t, log = _load(spark, location, store)
    table = _store(spark, "delete_evolutions", "evolutions",
                   *evolutions.delete_evolutions.change(log, t.evolutions), store)
    return table.select("id", "patient_id", "date", "eva", "notes", "author")


def insert_users(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF) -> DataFrame:
    t, log = _load(spark, location)
    return _publish(spark, "insert_users", "users", *users.insert_users(log, t.users, as_of))


def update_users(spark: SparkSession, location: str, as_of: dt.datetime = d.AS_OF) -> DataFrame:
    t, log = _load(spark, location)
    return _publish(spark, "update_users", "users", *users.update_users(log, t.users, as_of))


def delete_users(spark: SparkSession, location: str) -> DataFrame:
    t, log = _load(spark, location)
    table = _publish(spark, "delete_users", "users", *users.delete_users(log, t.users, t.patients))
    return table.select("id", "nome", "email", "role")


def apply_credential_changes(spark: SparkSession, location: str,
                             as_of: dt.datetime = d.CHALLENGE_PURGE_AS_OF) -> DataFrame:
    t, log = _load(spark, location)
    return _publish(spark, "apply_credential_changes", "biometric_credentials",
                    *credentials.apply_credential_changes(log, t.patients, t.biometric_credentials, as_of))
