"""Audit of the stored tables against their declared constraints.

Parquet enforces none of the keys, references, not-null, check or length
constraints the tables are declared with, so this job reports every row that
breaks one, as ``(table_name, row_id, rule, column)``:

* row rules (not-null, check, length) in one projection per table;
* key, unique and reference rules by counting, for every key that a row has or
  refers to, the rows that have it: no row is a broken reference, several are a
  repeated key. Only these keys are joined back to the rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.sources.sinks import publish

NOT_NULL = {
    "users": ["nome", "email", "role"],
    "patients": ["nome", "tipo", "dias", "valor", "porcentagem", "base", "ganho", "data_inicio"],
    "attendance": ["date", "status", "tipo"],
    "evolutions": ["date", "notes", "author"],
    "biometric_credentials": ["patient_id", "credential_id", "counter"],
    "webauthn_challenges": ["challenge", "type", "expires_at"],
}

UNIQUE = {
    "users": ["email"],
    "attendance": ["patient_id", "date", "tipo"],
    "biometric_credentials": ["credential_id"],
    "webauthn_challenges": ["challenge"],
}
# Table, column and the table whose id it holds.
REFERENCES = [
    ("patients", "profissional_id", "users"),
    ("attendance", "patient_id", "patients"),
    ("evolutions", "patient_id", "patients"),
    ("biometric_credentials", "patient_id", "patients"),
    ("attendance", "makeup_origin_id", "attendance"),
]
# Keys of all tables are counted together, so each has a place for an id, a date and a text.
PLACES = {"number": "long", "day": "date", "word": "string"}
PLACE_OF = {"date": "day", **dict.fromkeys(["tipo", "email", "credential_id", "challenge"], "word")}
# Keys that one task counts. Numbers compress so well that tasks sized by bytes would hold many millions.
KEYS_PER_TASK = 500_000

STAFF_ROLES = ["gestor", "profissional"]
ATTENDANCE_STATUSES = ["present", "absent", "makeup"]
ATTENDANCE_TYPES = ["regular", "avulso"]
MAX_TEXT = 255


def _rule(cond: Column, rule: str, column: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))


def _row_rules(df: DataFrame, table: str) -> DataFrame:
    rules = [_rule(F.col(c).isNull(), "not_null", c) for c in NOT_NULL[table]]
    if table == "users":
        rules += [
            _rule(~F.col("role").isin(*STAFF_ROLES), "check", "role"),
            _rule(F.length("nome") > MAX_TEXT, "length", "nome"),
            _rule(F.length("email") > MAX_TEXT, "length", "email"),
        ]
    elif table == "patients":
        rules.append(_rule(F.length("nome") > MAX_TEXT, "length", "nome"))
    elif table == "attendance":
        rules += [
            _rule(~F.col("status").isin(*ATTENDANCE_STATUSES), "check", "status"),
            _rule(~F.col("tipo").isin(*ATTENDANCE_TYPES), "check", "tipo"),
        ]
    elif table == "evolutions":
        rules.append(_rule(~F.col("eva").between(0, 10), "check", "eva"))
    found = F.array_compact(F.array(*rules))
    return df.select(F.col("id").alias("row_id"), F.explode(found).alias("v")).select(
        F.lit(table).alias("table_name"), "row_id", "v.rule", "v.column")


def _present(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def _keys(df: DataFrame, columns: list[str], table: str, key: list[str], stored: bool) -> DataFrame:
    """The values in ``columns`` as keys ``key`` of a table: ``stored`` there, or only referred to."""
    held = {PLACE_OF.get(c, "number"): F.col(c) for c in columns}
    return _present(df, columns).select(
        F.lit(f"{table}.{','.join(key)}").alias("key"),
        *[held.get(place, F.lit(None)).cast(kind).alias(place) for place, kind in PLACES.items()],
        F.lit(stored).alias("stored"))


def count_keys(tables: dict[str, DataFrame], keys_per_task: int = KEYS_PER_TASK) -> DataFrame:
    """Every key that a row has or refers to, with the number of ``rows`` that have it."""
    keys = [_keys(df, ["id"], name, ["id"], True) for name, df in tables.items()]
    keys += [_keys(tables[name], columns, name, columns, True) for name, columns in UNIQUE.items()]
    keys += [_keys(tables[name], [column], target, ["id"], False) for name, column, target in REFERENCES]
    per_row = {name: 1 + (name in UNIQUE) + sum(r[0] == name for r in REFERENCES) for name in tables}
    sizes = reduce(DataFrame.unionAll, [df.select(F.lit(per_row[name]).alias("n")) for name, df in tables.items()])
    tasks = max(1, math.ceil((sizes.agg(F.sum("n")).first()[0] or 0) / keys_per_task))
    together = reduce(DataFrame.unionAll, keys).repartition(tasks, "key", *PLACES)
    return together.groupBy("key", *PLACES).agg(F.count_if("stored").alias("rows"))


def _rows_with(df: DataFrame, table: str, columns: list[str], keys: DataFrame, rule: str) -> DataFrame:
    """The rows whose ``columns`` hold one of ``keys``, as breaking ``rule``."""
    broken = keys.select(*[F.col(PLACE_OF.get(c, "number")).alias(c) for c in columns])
    rows = _present(df, columns).select(F.col("id").alias("row_id"), *columns).join(broken, columns, "left_semi")
    return rows.select(F.lit(table).alias("table_name"), "row_id", F.lit(rule).alias("rule"),
                       F.lit(",".join(columns)).alias("column"))


def constraint_violations(users: DataFrame, patients: DataFrame, attendance: DataFrame,
                          evolutions: DataFrame, credentials: DataFrame, challenges: DataFrame) -> DataFrame:
    """Every broken key, unique, reference, not-null, check or length constraint, one row each."""
    tables = {
        "users": users, "patients": patients, "attendance": attendance, "evolutions": evolutions,
        "biometric_credentials": credentials, "webauthn_challenges": challenges,
    }
    counted = count_keys(tables).where(F.col("rows") != 1)
    counted = publish(users.sparkSession, counted, "constraint_violations", "broken_keys")
    repeated, missing = counted.where(F.col("rows") > 1), counted.where(F.col("rows") == 0)
    parts = [_row_rules(df, name) for name, df in tables.items()]
    parts.append(repeated.where(F.col("key").endswith(".id")).select(
        F.substring_index("key", ".", 1).alias("table_name"), F.col("number").alias("row_id"),
        F.lit("duplicate_key").alias("rule"), F.lit("id").alias("column")))
    for name, columns in UNIQUE.items():
        parts.append(_rows_with(tables[name], name, columns,
                                repeated.where(F.col("key") == f"{name}.{','.join(columns)}"), "unique"))
    for name, column, target in REFERENCES:
        parts.append(_rows_with(tables[name], name, [column],
                                missing.where(F.col("key") == f"{target}.id"), "foreign_key"))
    # Repeated rows of one id report each broken rule once.
    return reduce(DataFrame.unionByName, parts).distinct()
