"""Per-patient reports: the financial view, the roster and the single-patient read.

All three share one shape: scope and filter the patients, aggregate each fact
table by patient (partial aggregation on the map side, one row per patient
after the shuffle), then left-join the aggregates and the instructor's name.
Aggregating before joining keeps the two fact tables from multiplying into
each other. The users join is left to Spark: AQE broadcasts the users side
when its measured size is under the broadcast threshold and otherwise falls
back to a sort-merge join, with skew splitting for an instructor who holds a
large share of the patients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.calendar import as_date, overlaps
from lessonbook.functions.text import plan_type
from lessonbook.operators.pricing import PER_LESSON
from lessonbook.operators.scope import Viewer, scope_patients
from lessonbook.sources.schemas import MONEY_SUM

LESSON_STATUSES = ["present", "makeup"]


def is_lesson(status: Column) -> Column:
    """A row counts as a lesson given when it is a presence or a make-up."""
    return status.isin(*LESSON_STATUSES)


def instructor_names(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("profissional_id"), F.col("nome").alias("profissional_nome"))


def attendance_counts(attendance: DataFrame, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Per patient: all rows ever, and lessons given (in ``[start, end]`` when given)."""
    lesson = is_lesson(F.col("status"))
    if start is not None:
        lesson = lesson & F.col("date").between(F.lit(start), F.lit(end))
    return (
        attendance.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("total_attendance"), F.count_if(lesson).alias("aulas_realizadas"))
    )


def evolution_counts(evolutions: DataFrame) -> DataFrame:
    return (
        evolutions.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("total_evolutions"))
    )


def earnings_columns(tipo: Column, ganho: Column, lessons: Column) -> dict[str, Column]:
    """``ganho_convenio`` (per-lesson plans: earning x lessons) and the period's net earning."""
    per_lesson = F.coalesce(tipo == F.lit(PER_LESSON), F.lit(False))
    convenio = F.when(per_lesson, (ganho * lessons).cast(MONEY_SUM))
    return {
        "ganho_convenio": convenio,
        "ganho_liquido_periodo": F.when(per_lesson, convenio).otherwise(ganho.cast(MONEY_SUM)),
    }


def _with_counts(patients: DataFrame, users: DataFrame, attendance: DataFrame,
                 evolutions: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    counts = attendance_counts(attendance, start, end)
    notes = evolution_counts(evolutions)
    joined = (
        patients.join(instructor_names(users), "profissional_id", "left")
        .join(counts.withColumnRenamed("patient_id", "id"), "id", "left")
        .join(notes.withColumnRenamed("patient_id", "id"), "id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "*",
        F.coalesce("total_attendance", zero).alias("_ta"),
        F.coalesce("aulas_realizadas", zero).alias("_ar"),
        F.coalesce("total_evolutions", zero).alias("_te"),
    ).drop("total_attendance", "aulas_realizadas", "total_evolutions").withColumnsRenamed(
        {"_ta": "total_attendance", "_ar": "aulas_realizadas", "_te": "total_evolutions"}
    )


def period_financials(patients: DataFrame, users: DataFrame, attendance: DataFrame,
                      evolutions: DataFrame, start: str | dt.date, end: str | dt.date,
                      viewer: Viewer) -> DataFrame:
    """Earnings per patient enrolled at any time in ``[start, end]``.

    Lessons are counted inside the period; the attendance and note totals are
    lifetime. Stored prices are used as they are: a fixed plan earns its
    monthly ``ganho`` for any overlap, a per-lesson plan earns ``ganho`` per
    lesson given in the period.
    """
    start, end = as_date(start), as_date(end)
    active = scope_patients(patients, viewer).where(
        overlaps(F.col("data_inicio"), F.col("data_fim"), F.lit(start), F.lit(end))
    )
    base = _with_counts(
        active.select("id", "nome", "tipo", "profissional_id", "valor", "ganho"),
        users, attendance, evolutions, start, end,
    )
    earn = earnings_columns(F.col("tipo"), F.col("ganho"), F.col("aulas_realizadas"))
    return base.select(
        "id", "nome", plan_type(F.col("tipo")).alias("tipo"), "profissional_id", "profissional_nome",
        "valor", "ganho", "total_attendance", "aulas_realizadas", "total_evolutions",
        earn["ganho_convenio"].alias("ganho_convenio"),
        earn["ganho_liquido_periodo"].alias("ganho_liquido_periodo"),
    )


def patient_roster(patients: DataFrame, users: DataFrame, attendance: DataFrame,
                   evolutions: DataFrame, viewer: Viewer) -> DataFrame:
    """Every patient in scope with lifetime counts and derived earnings."""
    base = _with_counts(
        scope_patients(patients, viewer).select(
            "id", "nome", "tipo", "profissional_id", "data_fim", "created_at", "ganho"),
        users, attendance, evolutions, None, None,
    )
    earn = earnings_columns(F.col("tipo"), F.col("ganho"), F.col("aulas_realizadas"))
    return base.select(
        "id", "nome", plan_type(F.col("tipo")).alias("tipo"), "profissional_id", "profissional_nome",
        "data_fim", "created_at", "total_attendance", "aulas_realizadas", "total_evolutions", "ganho",
        earn["ganho_convenio"].alias("ganho_convenio"),
        earn["ganho_liquido_periodo"].alias("ganho_liquido_periodo"),
    )


def patient_with_professional(patients: DataFrame, users: DataFrame, viewer: Viewer) -> DataFrame:
    """Patient details with the instructor's name; counts are not fetched, so they read 0."""
    zero = F.lit(0).cast("bigint")
    per_lesson = F.coalesce(F.col("tipo") == F.lit(PER_LESSON), F.lit(False))
    joined = scope_patients(patients, viewer).join(instructor_names(users), "profissional_id", "left")
    return joined.select(
        "id", "nome", plan_type(F.col("tipo")).alias("tipo"), "profissional_id", "profissional_nome",
        "valor", "porcentagem", "base", "ganho", "ganho_fixo", "data_inicio", "data_fim",
        zero.alias("aulas_realizadas"), zero.alias("total_attendance"), zero.alias("total_evolutions"),
        F.when(per_lesson, F.lit(0).cast(MONEY_SUM)).alias("ganho_convenio"),
        F.when(per_lesson, F.lit(0).cast(MONEY_SUM)).otherwise(F.col("ganho").cast(MONEY_SUM))
        .alias("ganho_liquido_periodo"),
    )
