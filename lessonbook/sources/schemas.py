"""Declared schemas of the studio tables.

Schemas are fixed and never inferred. Every field is nullable on read because
Parquet enforces no constraints; the constraint audit reports what breaks them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_D = T.DateType()
_B = T.BooleanType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(20, 2)
EXERCISES = T.MapType(_S, T.ArrayType(_S))


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("id", _L), ("nome", _S), ("email", _S), ("role", _S),
    ("created_at", _NTZ), ("updated_at", _NTZ),
)

PATIENTS = _struct(
    ("id", _L), ("nome", _S), ("tipo", _S), ("profissional_id", _L),
    ("dias", T.ArrayType(_S)), ("horarios", T.MapType(_S, _S)),
    ("valor", MONEY), ("porcentagem", PERCENT), ("base", MONEY), ("ganho", MONEY),
    ("ganho_fixo", MONEY), ("data_inicio", _D), ("data_fim", _D),
    ("created_at", _NTZ), ("updated_at", _NTZ),
)

ATTENDANCE = _struct(
    ("id", _L), ("patient_id", _L), ("date", _D), ("status", _S), ("notes", _S),
    ("created_at", _NTZ), ("tipo", _S), ("valor", MONEY), ("reposto", _B),
    ("makeup_origin_id", _L),
)

# Column order of attendance as the change jobs publish it.
ATTENDANCE_OUT = [
    "id", "patient_id", "date", "status", "notes", "tipo", "valor", "reposto",
    "makeup_origin_id", "created_at",
]

EVOLUTIONS = _struct(
    ("id", _L), ("patient_id", _L), ("date", _NTZ), ("eva", _I), ("exercises", EXERCISES),
    ("notes", _S), ("author", _S), ("created_at", _NTZ), ("updated_at", _NTZ),
)

BIOMETRIC_CREDENTIALS = _struct(
    ("id", _L), ("patient_id", _L), ("credential_id", _S), ("counter", _I),
    ("device_name", _S), ("created_at", _TS), ("last_used_at", _TS),
)

WEBAUTHN_CHALLENGES = _struct(
    ("id", _L), ("challenge", _S), ("patient_id", _L), ("type", _S),
    ("expires_at", _TS), ("created_at", _TS),
)

CHECKIN_ATTEMPTS = _struct(
    ("seq", _L), ("ts", _TS), ("type", _S), ("credential_id", _S), ("patient_id", _L),
    ("date", _D), ("client_data", _S), ("verified", _B), ("counter", _I),
)

REQUEST_LOG = _struct(
    ("seq", _L), ("ts", _TS), ("user_id", _L), ("method", _S), ("path", _S), ("body", _S),
)

LEGACY_ATTENDANCE = _struct(("id", _S), ("date", _S), ("status", _S), ("notes", _S))
LEGACY_EVOLUTION = _struct(
    ("id", _S), ("date", _S), ("eva", _I), ("exercises", EXERCISES), ("notes", _S), ("author", _S),
)
LEGACY_DOCUMENTS = _struct(
    ("id", _S), ("nome", _S), ("profissional", _S), ("dias", T.ArrayType(_S)),
    ("horarios", T.MapType(_S, _S)), ("valor", T.DoubleType()), ("porcentagem", T.DoubleType()),
    ("base", T.DoubleType()), ("ganho", T.DoubleType()), ("data_inicio", _S), ("data_fim", _S),
    ("createdAt", _S), ("updatedAt", _S),
    ("attendance", T.ArrayType(LEGACY_ATTENDANCE)), ("evolutions", T.ArrayType(LEGACY_EVOLUTION)),
)

# The six tables the studio stores, in load order.
STORED = {
    "users": USERS,
    "patients": PATIENTS,
    "attendance": ATTENDANCE,
    "evolutions": EVOLUTIONS,
    "biometric_credentials": BIOMETRIC_CREDENTIALS,
    "webauthn_challenges": WEBAUTHN_CHALLENGES,
}

# Event and document inputs that sit beside the stored tables.
INPUTS = {
    "checkin_attempts": CHECKIN_ATTEMPTS,
    "request_log": REQUEST_LOG,
    "legacy_documents": LEGACY_DOCUMENTS,
    "request_log_recent": REQUEST_LOG,
    "legacy_documents_recent": LEGACY_DOCUMENTS,
}

ALL = {**STORED, **INPUTS}
