"""Ordered histories, day views, drop-ins and the make-up ledger.

Positions ("newest first") are numbered without one task per patient: rows are
ranked inside (patient, month) windows, and each month's offset is the number
of the patient's rows in later months, taken from a small per-month count
table. A patient holding a large share of all rows is thus spread over as many
tasks as it has months, and the numbering stays exact.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonbook.functions.calendar import as_date
from lessonbook.functions.text import sorted_map_json
from lessonbook.operators.scope import Viewer, scope_facts, scope_patients

DEFAULT_TOP_K = 5


def number_newest_first(df: DataFrame, key: str, when: Column, tiebreak: str = "id",
                        name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... per ``key`` by ``when`` descending, then ``tiebreak`` descending.

    Exact and gap-free; the window is split by month of ``when`` so no group
    is larger than one key's rows in one month. The rows are dealt by key and
    month first, since an input already dealt by key alone would be kept so.
    """
    bucketed = df.withColumn("_when", when).withColumn(
        "_bucket", F.trunc(F.to_date("_when"), "month")).repartition(key, "_bucket")
    within = Window.partitionBy(key, "_bucket").orderBy(F.col("_when").desc(), F.col(tiebreak).desc())
    ranked = bucketed.withColumn("_rank", F.row_number().over(within))
    sizes = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(key).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # A null month (null ``when``) sorts last, after every dated row of the key.
    offsets = sizes.select(
        F.col(key).alias("_key"), F.col("_bucket").alias("_month"),
        F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_offset"),
    )
    on = F.col(key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_month"))
    joined = ranked.join(offsets, on, "inner")
    return joined.select(*df.columns, (F.col("_rank") + F.col("_offset")).cast("int").alias(name))


def attendance_history(patients: DataFrame, attendance: DataFrame, viewer: Viewer) -> DataFrame:
    """Each in-scope patient's attendance rows, newest first, with their position."""
    rows = scope_facts(attendance, patients, viewer).select(
        "id", "patient_id", "date", "status", "notes", "tipo", "valor", "reposto",
        "makeup_origin_id", "created_at")
    return number_newest_first(rows, "patient_id", F.col("date"))


def evolution_history(patients: DataFrame, evolutions: DataFrame, viewer: Viewer) -> DataFrame:
    """Each in-scope patient's progress notes, newest first, exercises as sorted JSON."""
    rows = scope_facts(evolutions, patients, viewer).select(
        "id", "patient_id", "date", "eva", sorted_map_json(F.col("exercises")).alias("exercises"),
        "notes", "author")
    return number_newest_first(rows, "patient_id", F.col("date"))


def read_top_k(k: object) -> int:
    """The note count asked for, read as an integer from the leading digits of its text
    ("3abc" and "3.9" are 3); zero, negative, missing or non-numeric means the default of 5."""
    match = re.match(r"\s*([+-]?\d+)", "" if k is None else str(k))
    value = int(match.group(1)) if match else 0
    return value if value > 0 else DEFAULT_TOP_K


def latest_evolutions(patients: DataFrame, evolutions: DataFrame, viewer: Viewer,
                      k: object = DEFAULT_TOP_K) -> DataFrame:
    """The newest ``k`` notes of every in-scope patient.

    ``row_number() <= k`` is planned as a window group limit, which keeps at
    most ``k`` rows per patient in each task before the shuffle. Only those
    rows then meet the patients in scope.
    """
    top = read_top_k(k)
    rows = evolutions.where(F.col("patient_id").isNotNull()).select("id", "patient_id", "date", "eva", "notes", "author")
    order = Window.partitionBy("patient_id").orderBy(F.col("date").desc(), F.col("id").desc())
    ranked = rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return scope_facts(ranked, patients, viewer).select(*rows.columns, "position")


def attendance_on_date(patients: DataFrame, attendance: DataFrame, day: str | dt.date,
                       viewer: Viewer) -> DataFrame:
    """All attendance rows of one day for in-scope patients, any status or type."""
    rows = attendance.where(F.col("date") == F.lit(as_date(day)))
    return scope_facts(rows, patients, viewer).select(
        "id", "patient_id", "date", "status", "notes", "tipo", "valor", "reposto", "makeup_origin_id")


def drop_ins_in_period(patients: DataFrame, attendance: DataFrame, start: str | dt.date,
                       end: str | dt.date, viewer: Viewer) -> DataFrame:
    """Drop-in lessons in ``[start, end]`` with the patient's name, instructor and weekly times."""
    rows = attendance.where(
        (F.col("tipo") == "avulso") & F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    pats = scope_patients(patients, viewer).select(
        F.col("id").alias("patient_id"), F.col("nome").alias("patient_nome"), "profissional_id",
        sorted_map_json(F.col("horarios")).alias("horarios"))
    return rows.join(pats, "patient_id", "inner").select(
        "id", "patient_id", "date", "status", "valor", "notes", "patient_nome", "profissional_id", "horarios")


def owed_makeups(attendance: DataFrame) -> DataFrame:
    """Make-ups still owed: status makeup, not settled (null is not pending), regular or untyped."""
    return attendance.where(
        (F.col("status") == "makeup") & (F.col("reposto") == F.lit(False))
        & (F.col("tipo").isNull() | (F.col("tipo") == "regular")))


def pending_makeups(patients: DataFrame, attendance: DataFrame, ref_date: str | dt.date,
                    viewer: Viewer) -> DataFrame:
    """An instructor's unsettled make-ups in the month of ``ref_date``; none for a manager."""
    ref = as_date(ref_date)
    first = ref.replace(day=1)
    rows = owed_makeups(attendance).where(F.col("date").between(F.lit(first), F.last_day(F.lit(ref))))
    if viewer.is_manager:
        rows = rows.where(F.lit(False))
    pats = patients.where(F.col("profissional_id") == F.lit(viewer.user_id).cast("bigint")).select(
        F.col("id").alias("patient_id"), F.col("nome").alias("patient_nome"))
    return rows.join(pats, "patient_id", "inner").select("id", "patient_id", "date", "notes", "patient_nome")


def makeup_backlog(patients: DataFrame, attendance: DataFrame, as_of: str | dt.date,
                   viewer: Viewer) -> DataFrame:
    """Per patient with make-ups owed as of a date: how many, the oldest and its age in days."""
    day = as_date(as_of)
    owed = owed_makeups(attendance).where(F.col("date") <= F.lit(day)).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("pending"), F.min("date").alias("oldest"))
    pats = scope_patients(patients, viewer).select(F.col("id").alias("patient_id"), "profissional_id")
    return owed.join(pats, "patient_id", "inner").select(
        "patient_id", "profissional_id", "pending", "oldest",
        F.datediff(F.lit(day), F.col("oldest")).cast("int").alias("oldest_age_days"))


def makeup_ledger(attendance: DataFrame) -> DataFrame:
    """Every presence linked to a make-up origin that exists, with the days it took to settle."""
    presence = attendance.where(F.col("makeup_origin_id").isNotNull()).select(
        F.col("id").alias("presence_id"), F.col("patient_id").alias("presence_patient_id"),
        F.col("date").alias("presence_date"), F.col("makeup_origin_id").alias("origin_id"))
    origin = attendance.select(
        F.col("id").alias("origin_id"), F.col("patient_id").alias("origin_patient_id"),
        F.col("date").alias("origin_date"), F.col("reposto").alias("origin_reposto"))
    joined = presence.join(origin, "origin_id", "inner")
    return joined.select(
        "presence_id", "presence_patient_id", "presence_date", "origin_id", "origin_patient_id",
        "origin_date", "origin_reposto",
        F.datediff("presence_date", "origin_date").cast("int").alias("days_to_settle"),
        F.coalesce(F.col("presence_patient_id") == F.col("origin_patient_id"), F.lit(False)).alias("same_patient"),
    )
