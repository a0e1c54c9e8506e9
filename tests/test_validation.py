"""Request body validation on small hand-made request logs.

The bodies below are made up for the tests; each pins one rule or edge.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lessonbook.operators import validation
from lessonbook.sources import schemas
from lessonbook.sources.requests import parse_requests

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    data = [(seq, TS, user, method, path, body) for seq, user, method, path, body in rows]
    return spark.createDataFrame(data, schemas.REQUEST_LOG)


def _found(df):
    return sorted((r.seq, r.field, r.rule) for r in df.collect())


VALID_PATIENT = (
    '{"nome": "Ana Maria", "profissional": 2, "dias": ["seg", "qua"], "horarios": {"seg": "08:00"},'
    ' "tipo": "fixo", "valor": 300, "porcentagem": 30, "data_inicio": "2025-01-01", "extra": 1}'
)


def test_patient_rules(spark):
    log = _log(spark, [
        (1, 1, "POST", "/api/patients", VALID_PATIENT),
        (2, 1, "POST", "/api/patients",
         '{"nome": "Al", "profissional": "2", "dias": ["seg", "dom"], "horarios": {"seg": "24:00", "ter": 7},'
         ' "tipo": "mensal", "valor": -1, "porcentagem": 101, "data_inicio": "31/02/2025", "data_fim": null}'),
        (3, 1, "PUT", "/api/patients/7", '{"nome": "Ana'),
        (4, 1, "PUT", "/api/patients/7", '{}'),
        (5, 1, "POST", "/api/patients",
         '{"nome": 5, "profissional": -1.5, "profissional_id": "x", "dias": [], "tipo": "fixo",'
         ' "valor": "abc", "porcentagem": "-3", "data_inicio": "2025-01-01", "data_fim": "nope", "horarios": []}'),
        (6, 1, "POST", "/api/attendance/1/attendance", '{}'),
    ])
    got = _found(validation.patient_violations(log))
    assert got == sorted([
        (2, "nome", "string.min"),
        (2, "dias.1", "any.only"),
        (2, "tipo", "any.only"),
        (2, "valor", "number.positive"),
        (2, "porcentagem", "number.max"),
        (2, "data_inicio", "date.base"),
        (2, "horarios.seg", "string.pattern.base"),
        (2, "horarios.ter", "string.base"),
        (3, "", "json.invalid"),
        (4, "nome", "any.required"),
        (4, "profissional", "any.required"),
        (4, "dias", "any.required"),
        (4, "tipo", "any.required"),
        (4, "valor", "any.required"),
        (4, "porcentagem", "any.required"),
        (4, "data_inicio", "any.required"),
        (5, "nome", "string.base"),
        (5, "profissional", "number.integer"),
        (5, "profissional", "number.positive"),
        (5, "profissional_id", "number.base"),
        (5, "dias", "array.min"),
        (5, "valor", "number.base"),
        (5, "porcentagem", "number.min"),
        (5, "data_fim", "date.base"),
        (5, "horarios", "object.base"),
    ])


def test_attendance_rules(spark):
    log = _log(spark, [
        (1, 1, "POST", "/api/attendance/3/attendance", '{"date": "2025-02-10", "status": "present", "notes": ""}'),
        (2, 1, "PUT", "/api/attendance/3/attendance/9", '{"date": "", "status": "presente", "notes": 4}'),
        (3, 1, "POST", "/api/attendance/avulso", '{"patient_ids": [], "date": null, "valor": "0"}'),
        (4, 1, "POST", "/api/attendance/avulso", '{"patient_ids": [1, 2], "date": "2025-03-01", "valor": "60"}'),
        (5, 1, "POST", "/api/attendance/resolve-reposto", '{"makeupId": 3, "presentPatientId": "", "presentDate": null}'),
        (6, 1, "POST", "/api/attendance/3/attendance", 'null'),
        (7, 1, "POST", "/api/attendance/3/attendance", '{"date": "31/02/2025", "status": "absent"}'),
    ])
    got = _found(validation.attendance_violations(log))
    assert got == sorted([
        (2, "date", "any.required"),
        (2, "status", "any.only"),
        (2, "notes", "string.base"),
        (3, "patient_ids", "required"),
        (3, "date", "required"),
        (3, "valor", "required"),
        (5, "presentPatientId", "required"),
        (5, "presentDate", "required"),
        (6, "", "json.invalid"),
        (7, "date", "date.base"),
    ])


def test_evolution_rules(spark):
    log = _log(spark, [
        (1, 1, "POST", "/api/evolution/3/evolutions", '{"notes": " ", "eva": null, "exercises": {"mat": 1}}'),
        (2, 1, "PUT", "/api/evolution/3/evolutions/8",
         '{"notes": "", "eva": 12, "exercises": {"solo": "ponte", "chair": ["a", 3]}}'),
        (3, 1, "POST", "/api/evolution/3/evolutions", '{"notes": 1, "eva": 2.5, "date": "x", "exercises": []}'),
        (4, 1, "PUT", "/api/evolution/3/evolutions/8", '{"eva": "-1", "date": "2025-02-01T10:00:00"}'),
    ])
    got = _found(validation.evolution_violations(log))
    assert got == sorted([
        (2, "notes", "string.empty"),
        (2, "eva", "number.max"),
        (2, "exercises.solo", "array.base"),
        (2, "exercises.chair.1", "string.base"),
        (2, "date", "any.required"),
        (3, "notes", "string.base"),
        (3, "eva", "number.integer"),
        (3, "exercises", "object.base"),
        (3, "date", "date.base"),
        (4, "notes", "any.required"),
        (4, "eva", "number.min"),
    ])


@pytest.mark.parametrize("email,ok", [
    ("ana@studio.example", True),
    ("ana.maria@mail.studio-1.com", True),
    ("ana@localhost", False),
    ("ana@@studio.example", False),
    ("ana maria@studio.example", False),
    ("@studio.example", False),
    ("ana@studio.c1", False),
    ("ana@studio.example\n", False),
])
def test_email_shape(spark, email, ok):
    import json
    body = json.dumps({"nome": "Ana Maria", "email": email, "role": "gestor"})
    got = _found(validation.user_violations(_log(spark, [(1, 1, "POST", "/api/auth/register", body)])))
    assert (got == []) == ok


def test_user_forms(spark):
    log = _log(spark, [
        (1, 1, "POST", "/api/auth/register", '{"nome": "Jo", "email": 5, "role": "admin"}'),
        (2, 1, "POST", "/api/users", '{"nome": "  ", "email": "a@b.co"}'),
        (3, 1, "PUT", "/api/users/professionals/4", '{"nome": "Bia"}'),
        (4, 1, "POST", "/api/users/professionals", '[1]'),
        (5, 1, "POST", "/api/auth/register", '{}'),
    ])
    got = _found(validation.user_violations(log))
    assert got == sorted([
        (1, "nome", "string.min"),
        (1, "email", "string.email"),
        (1, "role", "any.only"),
        (2, "nome", "required"),
        (3, "email", "required"),
        (4, "", "json.invalid"),
        (5, "nome", "any.required"),
        (5, "email", "any.required"),
        (5, "role", "any.required"),
    ])


def test_a_repeated_key_is_still_an_object(spark):
    """The last value counts, as in JavaScript."""
    log = _log(spark, [(1, 1, "POST", "/api/patients", VALID_PATIENT.replace('"valor": 300', '"valor": 300, "valor": -1'))])
    assert _found(validation.patient_violations(log)) == [(1, "valor", "number.positive")]


def test_null_is_a_wrong_type_in_patient_bodies(spark):
    log = _log(spark, [
        (1, 1, "POST", "/api/patients",
         '{"nome": null, "profissional": null, "profissional_id": null, "dias": null, "horarios": null,'
         ' "tipo": null, "valor": null, "porcentagem": null, "data_inicio": null, "data_fim": null}'),
        (2, 1, "POST", "/api/patients",
         '{"nome": "Ana Maria", "profissional": 2, "dias": ["seg", 3, "", null], "horarios": {"seg": "", "ter": null},'
         ' "tipo": "", "valor": 1, "porcentagem": 1, "data_inicio": "2025-01-01"}'),
    ])
    assert _found(validation.patient_violations(log)) == sorted([
        (1, "nome", "string.base"), (1, "profissional", "number.base"), (1, "profissional_id", "number.base"),
        (1, "dias", "array.base"), (1, "horarios", "object.base"), (1, "tipo", "string.base"), (1, "tipo", "any.only"),
        (1, "valor", "number.base"), (1, "porcentagem", "number.base"), (1, "data_inicio", "date.base"),
        (2, "dias.1", "string.base"), (2, "dias.1", "any.only"), (2, "dias.2", "string.empty"),
        (2, "dias.2", "any.only"), (2, "dias.3", "string.base"), (2, "dias.3", "any.only"),
        (2, "horarios.seg", "string.empty"), (2, "horarios.ter", "string.base"),
        (2, "tipo", "string.empty"), (2, "tipo", "any.only"),
    ])


@pytest.mark.parametrize(("body", "accepted"), [
    ('{"a":1}', True), (' {"a":1}\n ', True), ('{"a":1,"a":2}', True), ('{}', True), ('{"a":1} {"b":2}', False), ('{"a":1}}', False),
    ('{"a":1} x}', False), ('{"a":1},{"b":2}', False), ('[{"a":1}]', False), ('"}"', False), ('{"a":1', False), ("", False), (None, False)])
def test_a_body_is_one_object_and_nothing_else(spark, body, accepted):
    log = _log(spark, [(1, 1, "POST", "/api/patients", body)])
    found = [r[2] for r in _found(validation.patient_violations(parse_requests(log)))]
    assert ("json.invalid" in found) == (not accepted)
