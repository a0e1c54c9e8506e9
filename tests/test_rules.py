"""Single rules on hand-built rows: who may register, what counts as a date, how ids are given (all data made up)."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from lessonbook.operators import documents, history, kpis, validation
from lessonbook.operators.changes import attendance, evolutions, users
from lessonbook.operators.scope import Viewer
from lessonbook.sources import sinks
from tests.builders import by_key, labels, requests, table

AS_OF = dt.datetime(2026, 1, 1)
D = dt.date


def _staff(spark):
    return table(spark, "users", [
        {"id": 1, "nome": "Gestora", "email": "g@studio.example", "role": "gestor"},
        {"id": 2, "nome": "Instrutor", "email": "i@studio.example", "role": "profissional"},
        {"id": 3, "nome": "Sem Alunos", "email": "s@studio.example", "role": "profissional"},
    ])


def _patients(spark):
    return table(spark, "patients", [
        {"id": 1, "nome": "Ana Lima", "profissional_id": 2, "ganho": Decimal("10.10")},
        {"id": 2, "nome": "Bia Souza", "profissional_id": 2, "ganho": Decimal("0.20")},
        {"id": 3, "nome": "Caio Dias", "profissional_id": None, "ganho": Decimal("99.00")},
    ])


def test_only_managers_register_staff(spark):
    body = {"nome": "Nova", "email": "n@studio.example", "role": "gestor"}
    log = requests(spark, [(seq, caller, "POST", "/api/auth/register", body)
                           for seq, caller in ((1, None), (2, 77), (3, 2), (4, 1))])
    added, result = users.insert_users(log, _staff(spark), AS_OF)
    assert labels(result) == [(1, "forbidden"), (2, "forbidden"), (3, "forbidden"), (4, "inserted")]
    assert added.count() == 4


def test_numbers_given_as_names_are_kept_as_text(spark):
    log = requests(spark, [(1, 1, "PUT", "/api/users/2", {"nome": 55, "email": 77})])
    changed, _ = users.update_users(log, _staff(spark), AS_OF)
    assert (by_key(changed)[2]["nome"], by_key(changed)[2]["email"]) == ("55", "77")


def test_new_ids_stay_unique_over_many_rows(spark):
    rows = spark.range(2_000_000).select(F.sha1(F.col("id").cast("string")).alias("key"))
    found = documents.dense_ids(rows, "key", 10).agg(
        F.count_distinct("new_id").alias("n"), F.min("new_id").alias("low"), F.max("new_id").alias("high")).first()
    assert tuple(found) == (2_000_000, 11, 2_000_010)


def test_lessons_of_no_patient_never_conflict(spark):
    rows = table(spark, "attendance", [
        {"id": k, "patient_id": None, "date": D(2025, 2, k), "status": "present"} for k in (1, 2, 3)])
    log = requests(spark, [
        (1, 1, "PUT", "/api/attendance/1/attendance/1", {"date": "2025-02-01", "status": "absent"}),
        (2, 1, "PUT", "/api/attendance/1/attendance/2", {"date": "2025-03-01", "status": "absent"}),
        (3, 1, "PUT", "/api/attendance/1/attendance/3", {"date": "2025-03-01", "status": "absent"})])
    changed, result = attendance.update_attendance(log, rows)
    assert labels(result) == [(1, "updated"), (2, "updated"), (3, "updated")]
    assert by_key(changed)[3]["date"] == D(2025, 3, 1)


def test_creation_time_does_not_follow_the_process_time_zone(spark):
    log = requests(spark, [(1, 1, "POST", "/api/attendance/1/attendance", {"date": "2025-02-10", "status": "present"})])
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/Sao_Paulo"
    time.tzset()
    try:
        new, _ = attendance.insert_attendance(log, _patients(spark), table(spark, "attendance", []), AS_OF)
        written = new.select(F.col("created_at").cast("string")).first()[0]
    finally:
        os.environ["TZ"] = before or "UTC"
        time.tzset()
    assert written == "2026-01-01 00:00:00"


def test_notes_keep_the_wall_time_they_name(spark):
    log = requests(spark, [(1, 1, "POST", "/api/evolution/1/evolutions",
                            {"notes": "x", "date": "2025-02-01T10:00:00-03:00"})])
    new, result = evolutions.insert_evolutions(log, _patients(spark), _staff(spark), table(spark, "evolutions", []), AS_OF)
    assert labels(result) == [(1, "inserted")]
    assert new.select(F.col("date").cast("string")).first()[0] == "2025-02-01 10:00:00"


def test_dates_need_a_year_and_bodies_end_with_their_object(spark):
    log = requests(spark, [
        (1, 1, "POST", "/api/attendance/1/attendance", {"date": "12:30", "status": "present"}),
        (2, 1, "POST", "/api/attendance/1/attendance", '{"date": "2025-02-10", "status": "present"} trailing'),
        (3, 1, "POST", "/api/attendance/1/attendance", {"date": "2025-02-10T09:00:00", "status": "present"})])
    found = validation.attendance_violations(log).collect()
    assert sorted((r["seq"], r["field"], r["rule"]) for r in found) == [(1, "date", "date.base"), (2, "", "json.invalid")]


def _start(spark):
    rows = [(1, dt.datetime(2025, 1, 1), 1, "POST", "/api/patients", '{"nome": "Ana", "data_inicio": "2025-03-04T08:00:00"}')]
    return spark.createDataFrame(rows, "seq long, ts timestamp, user_id long, method string, path string, body string")


def test_caseload_counts_the_patients_of_each_instructor(spark):
    found = kpis.professional_caseload(_staff(spark), _patients(spark)).collect()
    assert sorted((r["id"], r["total_alunos"]) for r in found) == [(2, 2), (3, 0)]


def test_pending_makeups_of_the_month_for_their_instructor(spark):
    owed = {"patient_id": 1, "status": "makeup", "tipo": "regular", "reposto": False}
    rows = table(spark, "attendance", [
        {"id": 1, "date": D(2025, 2, 3), **owed},
        {"id": 2, "date": D(2025, 2, 28), **owed, "tipo": None},
        {"id": 3, "date": D(2025, 3, 1), **owed},
        {"id": 4, "date": D(2025, 2, 4), **owed, "reposto": True},
        {"id": 5, "date": D(2025, 2, 5), **owed, "tipo": "avulso"},
        {"id": 6, "date": D(2025, 2, 6), **owed, "patient_id": 3},
    ])
    found = history.pending_makeups(_patients(spark), rows, D(2025, 2, 10), Viewer.instructor(2))
    assert sorted(r["id"] for r in found.collect()) == [1, 2]
    assert history.pending_makeups(_patients(spark), rows, D(2025, 2, 10), Viewer.manager()).count() == 0


def test_earnings_of_each_instructor(spark):
    found = {r["id"]: r.asDict() for r in kpis.professional_earnings(_staff(spark), _patients(spark)).collect()}
    assert Decimal("10.30") in found[2].values() and found.keys() >= {2}


def test_written_tables_are_checked_also_when_empty(spark, tmp_path):
    rows = table(spark, "attendance", [{"id": 1, "patient_id": 1, "date": D(2025, 1, 2)}, {"id": 2, "date": None},
                                       {"id": 2, "date": None}])
    for name, frame, many in (("some", rows, 3), ("none", rows.limit(0), 0)):
        for month in (None, "date"):
            back, read, written = sinks.write_verified(spark, frame, f"{tmp_path}/{name}_{month}", by_month_of=month)
            assert (read, written, back.count(), back.columns) == (many, many, many, rows.columns)
