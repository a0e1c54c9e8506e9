"""Batch change operators on small hand-built tables (names, dates and ids are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lessonbook.operators.changes import attendance, credentials, evolutions, users
from tests.builders import by_key, labels, requests, table

AS_OF = dt.datetime(2026, 1, 1)
D = dt.date


def _patients(spark):
    return table(spark, "patients", [
        {"id": 1, "nome": "Ana Lima", "tipo": "fixo", "profissional_id": 2, "dias": ["seg"], "valor": Decimal("400.00"),
         "porcentagem": Decimal("30.00"), "base": Decimal("120.00"), "ganho": Decimal("280.00"),
         "data_inicio": D(2025, 1, 1)},
        {"id": 2, "nome": "Bia Souza", "tipo": "convenio", "profissional_id": 2, "dias": ["ter"],
         "valor": Decimal("40.00"), "porcentagem": Decimal("0.00"), "base": Decimal("0.00"), "ganho": Decimal("25.00"),
         "data_inicio": D(2025, 1, 1)},
    ])


def _attendance(spark):
    return table(spark, "attendance", [
        {"id": 10, "patient_id": 1, "date": D(2025, 2, 10), "status": "present", "tipo": "regular", "reposto": False},
        {"id": 20, "patient_id": 1, "date": D(2025, 1, 5), "status": "makeup", "tipo": "regular", "reposto": False},
        {"id": 21, "patient_id": 2, "date": D(2025, 1, 6), "status": "makeup", "tipo": "regular", "reposto": True},
        {"id": 30, "patient_id": 2, "date": D(2025, 1, 13), "status": "present", "tipo": "regular", "reposto": False,
         "makeup_origin_id": 21},
    ])


def test_insert_attendance_conflicts_and_first_wins(spark):
    log = requests(spark, [
        (1, 1, "POST", "/api/attendance/1/attendance", {"date": "2025-02-10", "status": "present"}),
        (2, 1, "POST", "/api/attendance/1/attendance", {"date": "2025-02-11T09:00:00", "status": "absent"}),
        (3, 1, "POST", "/api/attendance/1/attendance", {"date": "2025-02-11", "status": "present", "notes": "x"}),
        (4, 1, "POST", "/api/attendance/99/attendance", {"date": "2025-02-11", "status": "present"}),
        (5, 1, "POST", "/api/attendance/1/attendance", {"date": "2025-02-12", "status": "presente"}),
    ])
    new, result = attendance.insert_attendance(log, _patients(spark), _attendance(spark), AS_OF)
    assert labels(result) == [(1, "conflict"), (2, "inserted"), (3, "conflict"), (4, "not_found"), (5, "invalid")]
    rows = by_key(new)
    assert rows[32]["date"] == D(2025, 2, 11) and rows[32]["notes"] == "" and rows[32]["tipo"] == "regular"
    assert len(rows) == 5


def test_upsert_drop_ins_is_idempotent(spark):
    log = requests(spark, [
        (1, 1, "POST", "/api/attendance/avulso", {"patient_ids": [1, 1, 2, 7], "date": "2025-03-01", "valor": 60}),
        (2, 1, "POST", "/api/attendance/avulso", {"patient_ids": [2], "date": "2025-03-01", "valor": "75.5",
                                                   "notes": "second"}),
        (3, 1, "POST", "/api/attendance/avulso", {"patient_ids": [], "date": "2025-03-01", "valor": 60}),
    ])
    once, result = attendance.upsert_drop_ins(log, _patients(spark), _attendance(spark), AS_OF)
    assert sorted((r.seq, r.patient_id, r.outcome) for r in result.collect()) == [
        (1, 1, "inserted"), (1, 2, "superseded"), (1, 7, "not_found"), (2, 2, "inserted"), (3, None, "invalid")]
    twice, again = attendance.upsert_drop_ins(log, _patients(spark), once, AS_OF)
    assert by_key(once) == by_key(twice)
    assert sorted((r.seq, r.patient_id, r.outcome) for r in again.collect())[3] == (2, 2, "updated")
    drop_in = [r for r in once.collect() if r.tipo == "avulso" and r.patient_id == 2][0]
    assert drop_in.valor == Decimal("75.50") and drop_in.notes == "second" and drop_in.status == "present"


def test_settle_then_delete_reopens(spark):
    log = requests(spark, [
        (1, 1, "POST", "/api/attendance/resolve-reposto",
         {"makeupId": 20, "presentPatientId": 1, "presentDate": "2025-01-12"}),
        (2, 1, "POST", "/api/attendance/resolve-reposto",
         {"makeupId": 20, "presentPatientId": 1, "presentDate": "2025-01-19"}),
        (3, 1, "POST", "/api/attendance/resolve-reposto",
         {"makeupId": 21, "presentPatientId": 2, "presentDate": "2025-01-20"}),
        (4, 1, "POST", "/api/attendance/resolve-reposto",
         {"makeupId": 10, "presentPatientId": 1, "presentDate": "2025-01-20"}),
        (5, 1, "POST", "/api/attendance/resolve-reposto", {"makeupId": 20}),
    ])
    settled, result = attendance.resolve_makeups(log, _attendance(spark), AS_OF)
    assert labels(result) == [(1, "settled"), (2, "rejected"), (3, "rejected"), (4, "rejected"), (5, "invalid")]
    rows = by_key(settled)
    assert rows[20]["reposto"] is True
    created = rows[31]
    assert (created["date"], created["makeup_origin_id"], created["notes"], created["status"]) == (
        D(2025, 1, 12), 20, "Reposição registrada", "present")
    delete = requests(spark, [(9, 1, "DELETE", "/api/attendance/1/attendance/31", None),
                              (10, 1, "DELETE", "/api/attendance/1/attendance/999", None)])
    reopened, outcome = attendance.delete_attendance(delete, settled)
    assert labels(outcome) == [(9, "deleted"), (10, "not_found")]
    assert by_key(reopened)[20]["reposto"] is False and 31 not in by_key(reopened)


def test_update_attendance_refuses_occupied_day(spark):
    log = requests(spark, [
        (1, 1, "PUT", "/api/attendance/1/attendance/20", {"date": "2025-02-10", "status": "present"}),
        (2, 1, "PUT", "/api/attendance/1/attendance/10", {"date": "2025-02-17", "status": "absent"}),
        (3, 1, "PUT", "/api/attendance/1/attendance/10", {"date": "2025-02-18", "status": "absent", "notes": "n"}),
        (4, 1, "PUT", "/api/attendance/1/attendance/77", {"date": "2025-02-18", "status": "absent"}),
    ])
    new, result = attendance.update_attendance(log, _attendance(spark))
    assert labels(result) == [(1, "conflict"), (2, "superseded"), (3, "updated"), (4, "not_found")]
    assert by_key(new)[10]["date"] == D(2025, 2, 18) and by_key(new)[10]["notes"] == "n"


def test_users_register_update_delete(spark):
    stored = table(spark, "users", [
        {"id": 1, "nome": "Gestora", "email": "g@studio.example", "role": "gestor"},
        {"id": 2, "nome": "Instrutor", "email": "i@studio.example", "role": "profissional"},
        {"id": 3, "nome": "Livre", "email": "l@studio.example", "role": "profissional"},
    ])
    log = requests(spark, [
        (1, 1, "POST", "/api/auth/register", {"nome": "Nova", "email": "n@studio.example", "role": "gestor"}),
        (2, 2, "POST", "/api/users/professionals", {"nome": "Outra", "email": "o@studio.example"}),
        (3, 1, "POST", "/api/users/professionals", {"nome": "Outra", "email": "n@studio.example"}),
        (4, 1, "POST", "/api/users", {"nome": "Dup", "email": "i@studio.example"}),
        (5, 1, "PUT", "/api/users/3", {"nome": "Livre 2", "email": "i@studio.example"}),
        (6, 1, "PUT", "/api/users/2", {"nome": "Instrutor 2", "email": "x@studio.example"}),
        (7, 1, "DELETE", "/api/users/professionals/2", None),
        (8, 1, "DELETE", "/api/users/professionals/3", None),
        (9, 2, "DELETE", "/api/users/professionals/3", None),
    ])
    added, result = users.insert_users(log, stored, AS_OF)
    assert labels(result) == [(1, "inserted"), (2, "forbidden"), (3, "conflict"), (4, "conflict")]
    assert by_key(added)[4]["role"] == "gestor"
    changed, result = users.update_users(log, stored, AS_OF)
    assert labels(result) == [(5, "conflict"), (6, "updated")]
    assert by_key(changed)[2]["role"] == "profissional"
    pats = _patients(spark)
    left, result = users.delete_users(log, stored, pats)
    assert labels(result) == [(7, "has_patients"), (8, "deleted"), (9, "forbidden")]
    assert set(by_key(left)) == {1, 2}


def test_credentials_delete_then_register(spark):
    stored = table(spark, "biometric_credentials", [
        {"id": 1, "patient_id": 1, "credential_id": "cred-a", "counter": 5},
        {"id": 2, "patient_id": 2, "credential_id": "cred-b", "counter": 1},
    ])
    log = requests(spark, [
        (1, None, "DELETE", "/api/biometric/1/cred-a", None),
        (2, None, "DELETE", "/api/biometric/1/cred-b", None),
        (3, None, "POST", "/api/biometric/register/complete", {"patientId": 2, "credential": {"id": "cred-a"}}),
        (4, None, "POST", "/api/biometric/register/complete",
         {"patientId": 1, "credential": {"id": "cred-a"}, "deviceName": "Tablet"}),
        (5, None, "POST", "/api/biometric/register/complete", {"patientId": 1, "credential": {"id": "cred-b"}}),
        (6, None, "POST", "/api/biometric/register/complete", {"patientId": 9, "credential": {"id": "cred-z"}}),
        (7, None, "POST", "/api/biometric/register/complete", {"patientId": 1, "credential": {}}),
        (8, None, "POST", "/api/biometric/register/complete", {"patientId": "", "credential": {"id": "cred-y"}}),
        (9, None, "POST", "/api/biometric/register/complete", '{"patientId": 1, "cred'),
    ])
    new, result = credentials.apply_credential_changes(log, _patients(spark), stored, AS_OF)
    assert labels(result) == [(1, "deleted"), (2, "not_found"), (3, "registered"), (4, "conflict"),
                              (5, "conflict"), (6, "not_found"), (7, "invalid"), (8, "invalid"), (9, "invalid")]
    rows = by_key(new, "credential_id")
    assert rows["cred-a"]["patient_id"] == 2 and rows["cred-a"]["device_name"] == "Dispositivo"
    assert rows["cred-a"]["counter"] == 0
    # A time with a zone is the same instant as its UTC time without one.
    zoned = AS_OF.replace(tzinfo=dt.timezone.utc).astimezone(dt.timezone(dt.timedelta(hours=-3)))
    again, _ = credentials.apply_credential_changes(log, _patients(spark), stored, zoned)
    assert by_key(again, "credential_id")["cred-a"]["created_at"] == rows["cred-a"]["created_at"]


def test_evolution_insert_update_patch(spark):
    stored = table(spark, "evolutions", [
        {"id": 5, "patient_id": 1, "date": dt.datetime(2025, 1, 2, 10), "eva": 3,
         "exercises": {"solo": ["ponte"]}, "notes": "antes", "author": "Instrutor"},
    ])
    staff = table(spark, "users", [{"id": 2, "nome": "Instrutor", "email": "i@studio.example", "role": "profissional"}])
    log = requests(spark, [
        (1, 2, "POST", "/api/evolution/1/evolutions", {"notes": "nova", "eva": 4,
                                                        "exercises": {"solo": ["a"], "mat": 1}}),
        (2, 99, "POST", "/api/evolution/1/evolutions", {"notes": "sem autor", "date": "2025-02-03"}),
        (3, 2, "PUT", "/api/evolution/1/evolutions/5", {"notes": "editada", "date": "2025-02-01T08:30:00"}),
        (4, 2, "PUT", "/api/evolution/1/evolutions/5", {"eva": 7, "notes": "  ", "date": "2025-02-05"}),
    ])
    added, result = evolutions.insert_evolutions(log, _patients(spark), staff, stored, AS_OF)
    rows = by_key(added)
    assert labels(result) == [(1, "inserted"), (2, "inserted")]
    assert rows[6]["author"] == "Instrutor" and rows[6]["exercises"] == {"solo": ["a"]} and rows[6]["date"] == AS_OF
    assert rows[7]["author"] == "Desconhecido" and rows[7]["date"] == dt.datetime(2025, 2, 3)
    updated, result = evolutions.update_evolutions(log, stored, AS_OF)
    assert labels(result) == [(3, "superseded"), (4, "updated")]
    row = by_key(updated)[5]
    assert (row["eva"], row["notes"], row["exercises"], row["author"], row["date"]) == (
        7, "  ", {}, "Instrutor", dt.datetime(2025, 2, 5))
    patched = by_key(evolutions.patch_evolutions_legacy(log, stored, AS_OF).table())[5]
    assert (patched["date"], patched["eva"], patched["notes"], patched["exercises"]) == (
        dt.datetime(2025, 2, 5), 7, "editada", {"solo": ["ponte"]})
