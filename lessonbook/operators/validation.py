"""Field-level validation of API request bodies, as data-quality jobs.

Every failing field is reported, by dotted JSON path, not just the first one.
Each request is checked in one projection: every rule yields an array of
``(field, rule)`` structs, the arrays are concatenated and exploded, so the
job is a single pass over the log with no shuffle. Body fields are read once
into their own columns, and the rule set of each request kind is written as
Spark SQL text that Spark parses in one call.

Rule names follow the API's validator: ``any.required``, ``any.only``,
``string.base``, ``string.empty``, ``string.min``, ``string.max``,
``string.pattern.base``, ``string.email``, ``number.base``,
``number.integer``, ``number.positive``, ``number.min``, ``number.max``,
``array.base``, ``array.min``, ``object.base``, ``date.base``, plus
``json.invalid`` for a body that is not a JSON object and ``required`` for
the forms that only test presence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.functions import body_sql as S
from lessonbook.functions.calendar import SCHEDULE_KEYS
from lessonbook.sources.requests import parse_requests

VIOLATION = "array<struct<field:string,rule:string>>"

PATIENT_ROUTES = ["patient_create", "patient_update"]
ATTENDANCE_ROUTES = ["attendance_create", "attendance_update"]
DROP_IN_ROUTES = ["drop_in"]
SETTLE_ROUTES = ["makeup_settle"]
EVOLUTION_ROUTES = ["evolution_create", "evolution_update"]
REGISTER_ROUTES = ["register"]
STAFF_FORM_ROUTES = ["staff_create", "instructor_create", "staff_update", "instructor_update"]

PLAN_TYPES = ["fixo", "experimental", "convenio"]
ATTENDANCE_STATUSES = ["present", "absent", "makeup"]
STAFF_ROLES = ["gestor", "profissional"]
EXERCISE_KEYS = ["reformer", "cadillac", "chair", "barrel", "solo"]

# A 24-hour time of day, 00:00 to 23:59.
TIME_OF_DAY = r"^([01]\d|2[0-3]):([0-5]\d)\z"

# A well-formed email: no white space, one @, a non-empty local part, and two
# or more dot-separated labels of letters, digits or hyphens, the last of
# which holds at least two letters.
EMAIL = r"^[^\s@]+@([A-Za-z0-9-]+\.)+(?=[0-9-]*[A-Za-z][0-9-]*[A-Za-z])[A-Za-z0-9-]+\z"

BLANK = r"^\s*\z"

EMPTY = f"CAST(array() AS {VIOLATION})"


def _in(values: Sequence[str]) -> str:
    return "(" + ", ".join(S.lit(v) for v in values) + ")"


def _one(field: str, rule: str) -> str:
    return f"array(named_struct('field', {S.lit(field)}, 'rule', {S.lit(rule)}))"


def _if(cond: str, field: str, rule: str) -> str:
    return f"(CASE WHEN coalesce({cond}, false) THEN {_one(field, rule)} ELSE {EMPTY} END)"


def _first(field: str, checks: Sequence[tuple[str, str | None]]) -> str:
    """The first failing check of one field; a check with no rule stops without a violation."""
    whens = " ".join(
        f"WHEN coalesce({cond}, false) THEN {_one(field, rule) if rule else EMPTY}" for cond, rule in checks)
    return f"(CASE {whens} ELSE {EMPTY} END)"


def _concat(*parts: str) -> str:
    return f"CAST(concat({', '.join(parts)}) AS {VIOLATION})"


def _string_rules(v: str, field: str, required: bool, lo: int | None = None, hi: int | None = None) -> str:
    t = S.text(v)
    checks: list[tuple[str, str | None]] = [
        (f"{v} IS NULL", "any.required" if required else None),
        (f"NOT {S.is_string(v)}", "string.base"),
        (f"{t} = ''", "string.empty"),
    ]
    if lo is not None:
        checks.append((f"length({t}) < {lo}", "string.min"))
    if hi is not None:
        checks.append((f"length({t}) > {hi}", "string.max"))
    return _first(field, checks)


def _number_rules(v: str, field: str, required: bool, integer: bool = False, positive: bool = False,
                  non_negative: bool = False, lo: float | None = None, hi: float | None = None) -> str:
    """Base checks stop at the first failure; the value rules are all reported."""
    absent = f"{v} IS NULL"
    base = _first(field, [
        (absent, "any.required" if required else None),
        (f"NOT {S.is_numeric(v)}", "number.base"),
    ])
    ok = f"(NOT coalesce({absent}, false) AND {S.is_numeric(v)})"
    n = S.number(v)
    rules = []
    if integer:
        rules.append(_if(f"{ok} AND {n} <> floor({n})", field, "number.integer"))
    if positive:
        rules.append(_if(f"{ok} AND {n} <= 0", field, "number.positive"))
    if non_negative:
        rules.append(_if(f"{ok} AND {n} < 0", field, "number.positive"))
    if lo is not None:
        rules.append(_if(f"{ok} AND {n} < {lo}", field, "number.min"))
    if hi is not None:
        rules.append(_if(f"{ok} AND {n} > {hi}", field, "number.max"))
    return _concat(base, *rules) if rules else base


def _non_string_items(arr: str, prefix: str) -> str:
    """(prefix + index, 'string.base') for every element of an array<variant> that is not a string."""
    tagged = (f"transform({arr}, (x, i) -> named_struct('field', concat({S.lit(prefix)}, CAST(i AS STRING)), "
              f"'rule', CASE WHEN NOT {S.is_string('x')} THEN 'string.base' END))")
    return f"filter({tagged}, s -> s.rule IS NOT NULL)"


def _item(prefix: str, index: str) -> str:
    return f"concat({S.lit(prefix)}, CAST({index} AS STRING))"


def _choice_rules(v: str, field: str, allowed: Sequence[str]) -> str:
    """Text out of a fixed list; ``field`` is a SQL expression. A wrong type or '' is reported beside it."""
    rules = (f"CASE WHEN NOT {S.is_string(v)} THEN array('string.base', 'any.only') "
             f"WHEN {S.text(v)} = '' THEN array('string.empty', 'any.only') "
             f"WHEN {S.text(v)} NOT IN {_in(allowed)} THEN array('any.only') ELSE CAST(array() AS array<string>) END")
    return f"CAST(transform({rules}, r -> named_struct('field', {field}, 'rule', r)) AS {VIOLATION})"


def _of_routes(requests: DataFrame, routes: list[str]) -> DataFrame:
    if "route" not in requests.columns:
        requests = parse_requests(requests)
    return requests.where(F.col("route").isin(*routes))


def _column(name: str) -> str:
    return f"_f_{name.replace('.', '_')}"


def _project(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read each named body field once into its own column ``_f_<name>``."""
    doc = F.col("doc")
    return rows.select("seq", "route", "is_object", *[B.field(doc, n).alias(_column(n)) for n in names])


def _tag(df: DataFrame, violations: str) -> DataFrame:
    """One row per (seq, field, rule); a non-object body gives ('', 'json.invalid') alone."""
    checked = F.expr(f"CASE WHEN is_object THEN {violations} ELSE {_one('', 'json.invalid')} END")
    return df.select("seq", F.explode(checked).alias("v")).select("seq", "v.field", "v.rule")


PATIENT_FIELDS = ["nome", "profissional", "profissional_id", "dias", "tipo", "valor", "porcentagem",
                  "data_inicio", "data_fim", "horarios"]


def patient_violations(requests: DataFrame) -> DataFrame:
    """Rule violations of patient create and update bodies.

    A field given as null is not absent: it has the wrong type, except in
    ``data_fim``, where null means an open end. A plan type or weekday outside
    its list is reported as such beside any text rule it breaks.
    """
    rows = _project(_of_routes(requests, PATIENT_ROUTES), PATIENT_FIELDS)
    g = _column
    dias, arr = g("dias"), S.as_array(g("dias"))
    days = f"flatten(transform({arr}, (x, i) -> {_choice_rules('x', _item('dias.', 'i'), SCHEDULE_KEYS)}))"
    dias_rules = (f"(CASE WHEN {dias} IS NULL THEN {_one('dias', 'any.required')} "
                  f"WHEN NOT {S.is_array(dias)} THEN {_one('dias', 'array.base')} "
                  f"WHEN size({arr}) = 0 THEN {_one('dias', 'array.min')} "
                  f"ELSE CAST({days} AS {VIOLATION}) END)")
    tipo = g("tipo")
    tipo_rules = (f"(CASE WHEN {tipo} IS NULL THEN {_one('tipo', 'any.required')} "
                  f"ELSE {_choice_rules(tipo, S.lit('tipo'), PLAN_TYPES)} END)")
    inicio, fim, horarios = g("data_inicio"), g("data_fim"), g("horarios")
    bad_times = (f"transform(map_entries(map_filter({S.as_map(horarios)}, "
                 f"(k, x) -> NOT coalesce({S.text('x')} RLIKE {S.raw(TIME_OF_DAY)}, false))), "
                 f"e -> named_struct('field', concat('horarios.', e.key), "
                 f"'rule', CASE WHEN NOT {S.is_string('e.value')} THEN 'string.base' "
                 f"WHEN {S.text('e.value')} = '' THEN 'string.empty' ELSE 'string.pattern.base' END))")
    horarios_rules = (f"(CASE WHEN {horarios} IS NULL THEN {EMPTY} "
                      f"WHEN NOT {S.is_object(horarios)} THEN {_one('horarios', 'object.base')} "
                      f"ELSE CAST({bad_times} AS {VIOLATION}) END)")
    violations = _concat(
        _string_rules(g("nome"), "nome", True, 3, 255),
        _number_rules(g("profissional"), "profissional", True, integer=True, positive=True),
        _number_rules(g("profissional_id"), "profissional_id", False, integer=True, positive=True),
        dias_rules,
        tipo_rules,
        _number_rules(g("valor"), "valor", True, non_negative=True),
        _number_rules(g("porcentagem"), "porcentagem", True, lo=0, hi=100),
        _first("data_inicio", [(f"{inicio} IS NULL", "any.required"), (f"NOT {S.is_date(inicio)}", "date.base")]),
        _if(f"NOT {S.is_null(fim)} AND NOT {S.is_date(fim)}", "data_fim", "date.base"),
        horarios_rules,
    )
    return _tag(rows, violations)


def attendance_violations(requests: DataFrame) -> DataFrame:
    """Rule violations of attendance, drop-in and make-up settlement bodies.

    For these forms a field is missing when it is absent, null or ''.
    """
    names = ["date", "status", "notes", "patient_ids", "valor", "makeupId", "presentPatientId", "presentDate"]
    rows = _project(_of_routes(requests, ATTENDANCE_ROUTES + DROP_IN_ROUTES + SETTLE_ROUTES), names)
    g = _column
    date, status, notes = g("date"), g("status"), g("notes")
    regular = _concat(
        _first("date", [(S.is_missing(date), "any.required"), (f"NOT {S.is_date(date)}", "date.base")]),
        _first("status", [(S.is_missing(status), "any.required"),
                          (f"NOT coalesce({S.text(status)} IN {_in(ATTENDANCE_STATUSES)}, false)", "any.only")]),
        _if(f"NOT {S.is_null(notes)} AND NOT {S.is_string(notes)}", "notes", "string.base"),
    )
    ids, valor = g("patient_ids"), g("valor")
    drop_in = _concat(
        _if(f"NOT {S.is_array(ids)} OR size({S.as_array(ids)}) = 0", "patient_ids", "required"),
        _if(S.is_missing(date), "date", "required"),
        _if(f"{S.is_missing(valor)} OR coalesce({S.number(valor)} = 0, false)", "valor", "required"),
    )
    settle = _concat(*[_if(S.is_missing(g(f)), f, "required")
                       for f in ("makeupId", "presentPatientId", "presentDate")])
    violations = (f"(CASE WHEN route IN {_in(ATTENDANCE_ROUTES)} THEN {regular} "
                  f"WHEN route = 'drop_in' THEN {drop_in} ELSE {settle} END)")
    return _tag(rows, violations)


def evolution_violations(requests: DataFrame) -> DataFrame:
    """Rule violations of progress-note create and update bodies."""
    rows = _project(_of_routes(requests, EVOLUTION_ROUTES), ["notes", "eva", "exercises", "date"])
    g = _column
    notes, eva, exercises, date = g("notes"), g("eva"), g("exercises"), g("date")
    eva_rules = (f"(CASE WHEN {S.is_null(eva)} THEN {EMPTY} ELSE "
                 f"{_number_rules(eva, 'eva', False, integer=True, lo=0, hi=10)} END)")
    key_rules = []
    for key in EXERCISE_KEYS:
        value = f"try_variant_get({exercises}, {S.lit('$.' + key)}, 'variant')"
        key_rules.append(
            f"(CASE WHEN {value} IS NULL THEN {EMPTY} "
            f"WHEN NOT {S.is_array(value)} THEN {_one('exercises.' + key, 'array.base')} "
            f"ELSE CAST({_non_string_items(S.as_array(value), 'exercises.' + key + '.')} AS {VIOLATION}) END)")
    exercise_rules = (f"(CASE WHEN {exercises} IS NULL THEN {EMPTY} "
                      f"WHEN NOT {S.is_object(exercises)} THEN {_one('exercises', 'object.base')} "
                      f"ELSE {_concat(*key_rules)} END)")
    date_rules = (f"(CASE WHEN route = 'evolution_update' AND {S.is_null(date)} THEN {_one('date', 'any.required')} "
                  f"WHEN {date} IS NOT NULL AND NOT {S.is_date(date)} THEN {_one('date', 'date.base')} "
                  f"ELSE {EMPTY} END)")
    violations = _concat(
        _first("notes", [(S.is_null(notes), "any.required"), (f"NOT {S.is_string(notes)}", "string.base"),
                         (f"{S.text(notes)} = ''", "string.empty")]),
        eva_rules, exercise_rules, date_rules,
    )
    return _tag(rows, violations)


def user_violations(requests: DataFrame) -> DataFrame:
    """Rule violations of staff registration bodies and staff form bodies."""
    rows = _project(_of_routes(requests, REGISTER_ROUTES + STAFF_FORM_ROUTES), ["nome", "email", "role"])
    g = _column
    nome, email, role = g("nome"), g("email"), g("role")
    register = _concat(
        _first("nome", [(f"NOT {S.is_string(nome)}", "any.required"), (f"length({S.text(nome)}) < 3", "string.min"),
                        (f"length({S.text(nome)}) > 255", "string.max")]),
        _first("email", [(S.is_null(email), "any.required"),
                         (f"NOT coalesce({S.text(email)} RLIKE {S.raw(EMAIL)}, false)", "string.email")]),
        _first("role", [(S.is_null(role), "any.required"),
                        (f"NOT coalesce({S.text(role)} IN {_in(STAFF_ROLES)}, false)", "any.only")]),
    )
    form = _concat(*[
        _if(f"{S.is_null(v)} OR coalesce({S.text(v)} RLIKE {S.raw(BLANK)}, false)", f, "required")
        for f, v in (("nome", nome), ("email", email))
    ])
    violations = f"(CASE WHEN route = 'register' THEN {register} ELSE {form} END)"
    return _tag(rows, violations)


def valid_requests(requests: DataFrame, violations: DataFrame, routes: list[str]) -> DataFrame:
    """Requests of the given routes with no violation (a left anti join on seq)."""
    return _of_routes(requests, routes).join(violations.select("seq"), "seq", "left_anti")
