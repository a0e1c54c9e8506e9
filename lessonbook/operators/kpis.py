"""Dashboard summaries and per-patient or per-instructor statistics.

Every statistic is a hash aggregate with a partial (map-side) step, so a
patient or instructor holding a large share of the rows costs one partial row
per task, not a skewed shuffle. Month-by-month figures come from expanding
each patient into the months it is enrolled in (a generator, no join), which
is exact and keeps the work proportional to patient-months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.functions.calendar import as_date, month_starts, overlaps
from lessonbook.functions.money import rate_pct, to_fixed2
from lessonbook.operators.pricing import PER_LESSON, TRIAL
from lessonbook.operators.reports import instructor_names, is_lesson
from lessonbook.operators.scope import INSTRUCTOR, Viewer, scope_patients
from lessonbook.sources.schemas import MONEY_SUM


def _zero_sum() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _not_trial(tipo: Column) -> Column:
    return ~F.coalesce(tipo == F.lit(TRIAL), F.lit(False))


def _per_lesson(tipo: Column) -> Column:
    return F.coalesce(tipo == F.lit(PER_LESSON), F.lit(False))


def _status_counts(attendance: DataFrame, keys: list[str | Column]) -> DataFrame:
    return attendance.groupBy(*keys).agg(
        F.count_if(is_lesson(F.col("status"))).alias("lessons"),
        F.count_if(F.col("status") == "present").alias("present"),
        F.count_if(F.col("status") == "absent").alias("absent"),
    )


def _summary(per_patient: DataFrame, trial_earns: bool, group: list[str] = ()) -> DataFrame:
    """Totals over per-patient rows (tipo, ganho, lessons, present, absent)."""
    lessons = F.coalesce("lessons", F.lit(0))
    earning = F.when(_per_lesson(F.col("tipo")), F.col("ganho") * lessons).otherwise(F.col("ganho"))
    if not trial_earns:
        earning = F.when(_not_trial(F.col("tipo")), earning).otherwise(F.lit(0))
    agg = per_patient.groupBy(*group).agg(
        F.count_if(_not_trial(F.col("tipo"))).alias("total_alunos"),
        F.coalesce(F.sum(earning.cast(MONEY_SUM)), _zero_sum()).cast(MONEY_SUM).alias("ganho_total"),
        F.coalesce(F.sum("present"), F.lit(0)).cast("bigint").alias("presencas"),
        F.coalesce(F.sum("absent"), F.lit(0)).cast("bigint").alias("faltas"),
    )
    return agg.withColumn("taxa_presenca", rate_pct(F.col("presencas"), F.col("presencas") + F.col("faltas")))


def overall_kpis(patients: DataFrame, attendance: DataFrame, viewer: Viewer) -> DataFrame:
    """One row of lifetime totals for the viewer's patients; zeros when there are none."""
    scoped = scope_patients(patients, viewer).select(F.col("id").alias("patient_id"), "tipo", "ganho")
    counts = _status_counts(attendance.where(F.col("patient_id").isNotNull()), ["patient_id"])
    return _summary(scoped.join(counts, "patient_id", "left"), trial_earns=True)


def period_kpis(patients: DataFrame, attendance: DataFrame, start: str | dt.date,
                end: str | dt.date, viewer: Viewer) -> DataFrame:
    """One row of totals for patients enrolled in ``[start, end]`` and their rows in it.

    Trials earn nothing here; a fixed plan earns its stored monthly ``ganho``
    for any overlap.
    """
    start, end = as_date(start), as_date(end)
    active = scope_patients(patients, viewer).where(
        overlaps(F.col("data_inicio"), F.col("data_fim"), F.lit(start), F.lit(end))
    ).select(F.col("id").alias("patient_id"), "tipo", "ganho")
    in_period = attendance.where(F.col("date").between(F.lit(start), F.lit(end)) & F.col("patient_id").isNotNull())
    counts = _status_counts(in_period, ["patient_id"])
    return _summary(active.join(counts, "patient_id", "left"), trial_earns=False)


def patient_months(patients: DataFrame, first: dt.date, last_end: dt.date) -> DataFrame:
    """One row per patient and calendar month of ``[first, last_end]`` the enrolment overlaps.

    ``month`` is the first day. A row exists when ``data_inicio <= month end``
    and the enrolment has not ended before the month starts.
    """
    lo = F.greatest(F.trunc("data_inicio", "month"), F.lit(first))
    hi = F.least(F.coalesce(F.trunc("data_fim", "month"), F.lit(last_end)), F.trunc(F.lit(last_end), "month"))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))
    return patients.select("*", F.explode(months).alias("month")).where(
        overlaps(F.col("data_inicio"), F.col("data_fim"), F.col("month"), F.last_day("month"))
    )


def monthly_kpis(spark: SparkSession, patients: DataFrame, attendance: DataFrame,
                 first_month: str | dt.date, last_month: str | dt.date, viewer: Viewer) -> DataFrame:
    """``period_kpis`` for every calendar month in the range, one row per month, empty months as zeros."""
    calendar = month_starts(spark, first_month, last_month)
    first = as_date(first_month).replace(day=1)
    last_end = _month_end(as_date(last_month))
    scoped = scope_patients(patients, viewer).select(F.col("id").alias("patient_id"), "tipo", "ganho",
                                                     "data_inicio", "data_fim")
    active = patient_months(scoped, first, last_end).select("patient_id", "month", "tipo", "ganho")
    rows = attendance.where(F.col("date").between(F.lit(first), F.lit(last_end)) & F.col("patient_id").isNotNull())
    counts = _status_counts(rows, ["patient_id", F.trunc("date", "month").alias("month")])
    per_month = _summary(active.join(counts, ["patient_id", "month"], "left"), trial_earns=False, group=["month"])
    # The calendar holds one row per requested month, so its size is bounded by the parameters.
    out = F.broadcast(calendar).join(per_month, "month", "left")
    return out.select(
        "month",
        F.coalesce("total_alunos", F.lit(0)).cast("bigint").alias("total_alunos"),
        F.coalesce("ganho_total", _zero_sum()).alias("ganho_total"),
        F.coalesce("presencas", F.lit(0)).cast("bigint").alias("presencas"),
        F.coalesce("faltas", F.lit(0)).cast("bigint").alias("faltas"),
        F.coalesce("taxa_presenca", F.lit(0.0)).alias("taxa_presenca"),
    )


def instructor_monthly_earnings(patients: DataFrame, users: DataFrame, attendance: DataFrame,
                                first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """Payroll: per month and instructor, active patients, lessons and period earnings.

    Trials count at their stored earning; per-lesson plans earn per lesson in
    the month; patients without an instructor form their own group.
    """
    first = as_date(first_month).replace(day=1)
    last_end = _month_end(as_date(last_month))
    pats = patients.select(F.col("id").alias("patient_id"), "profissional_id", "tipo", "ganho",
                           "data_inicio", "data_fim")
    active = patient_months(pats, first, last_end)
    rows = attendance.where(F.col("date").between(F.lit(first), F.lit(last_end)) & F.col("patient_id").isNotNull())
    lessons = rows.groupBy("patient_id", F.trunc("date", "month").alias("month")).agg(
        F.count_if(is_lesson(F.col("status"))).alias("lessons"))
    joined = active.join(lessons, ["patient_id", "month"], "left").withColumn(
        "lessons", F.coalesce("lessons", F.lit(0)).cast("bigint"))
    earning = F.when(_per_lesson(F.col("tipo")), F.col("ganho") * F.col("lessons")).otherwise(F.col("ganho"))
    per = joined.groupBy("month", "profissional_id").agg(
        F.count(F.lit(1)).alias("patients"),
        F.sum("lessons").cast("bigint").alias("lessons"),
        F.sum(earning.cast(MONEY_SUM)).cast(MONEY_SUM).alias("ganho_periodo"),
    )
    return per.join(instructor_names(users), "profissional_id", "left").select(
        "month", "profissional_id", "profissional_nome", "patients", "lessons", "ganho_periodo")


def attendance_stats(patients: DataFrame, attendance: DataFrame, viewer: Viewer) -> DataFrame:
    """Per patient in scope: presences, absences, make-ups, all rows and present/all as a rate."""
    counts = attendance.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count_if(F.col("status") == "present").alias("present"),
        F.count_if(F.col("status") == "absent").alias("absent"),
        F.count_if(F.col("status") == "makeup").alias("makeup"),
        F.count(F.lit(1)).alias("total"),
    )
    scoped = scope_patients(patients, viewer).select(F.col("id").alias("patient_id"))
    joined = scoped.join(counts, "patient_id", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "patient_id",
        *[F.coalesce(c, zero).alias(c) for c in ("present", "absent", "makeup", "total")],
    )
    return out.withColumn("attendance_rate", rate_pct(F.col("present"), F.col("total")))


def average_pain(patients: DataFrame, evolutions: DataFrame, viewer: Viewer) -> DataFrame:
    """Per patient in scope: mean pain score (eva) with two places; null without scores."""
    means = evolutions.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.avg("eva").alias("mean"))
    scoped = scope_patients(patients, viewer).select(F.col("id").alias("patient_id"))
    return scoped.join(means, "patient_id", "left").select(
        "patient_id", to_fixed2(F.col("mean")).alias("average_eva"))


def pain_trend_monthly(patients: DataFrame, evolutions: DataFrame, viewer: Viewer) -> DataFrame:
    """Per patient in scope and month with notes: notes, scored notes and mean pain score."""
    scoped = scope_patients(patients, viewer).select(F.col("id").alias("patient_id"))
    notes = evolutions.where(F.col("patient_id").isNotNull())
    per = notes.groupBy("patient_id", F.trunc(F.to_date("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("notes"),
        F.count("eva").alias("scored"),
        F.avg("eva").alias("mean"),
    ).join(scoped, "patient_id", "left_semi")
    return per.select("patient_id", "month", "notes", "scored", to_fixed2(F.col("mean")).alias("average_eva"))


def _patients_per_instructor(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("profissional_id").isNotNull()).groupBy("profissional_id").agg(
        F.count_distinct("id").alias("total_alunos"),
        F.sum("ganho").alias("ganho_sum"),
        F.count(F.lit(1)).alias("patient_rows"),
    )


def professional_caseload(users: DataFrame, patients: DataFrame) -> DataFrame:
    """Per instructor: distinct patients assigned, any type or dates; 0 when none."""
    staff = users.where(F.col("role") == INSTRUCTOR).select("id", "nome")
    per = _patients_per_instructor(patients).withColumnRenamed("profissional_id", "id")
    return staff.join(per, "id", "left").select(
        "id", "nome", F.coalesce("total_alunos", F.lit(0)).cast("bigint").alias("total_alunos"))


def professional_earnings(users: DataFrame, patients: DataFrame) -> DataFrame:
    """Instructor directory with patient count and the plain sum of stored earnings."""
    staff = users.where(F.col("role") == INSTRUCTOR).select("id", "nome", "email", "role", "created_at")
    per = _patients_per_instructor(patients).withColumnRenamed("profissional_id", "id")
    return staff.join(per, "id", "left").select(
        "id", "nome", "email", "role", "created_at",
        F.coalesce("total_alunos", F.lit(0)).cast("bigint").alias("total_alunos"),
        F.coalesce(F.col("ganho_sum").cast(MONEY_SUM), _zero_sum()).alias("ganho_total"),
    )


def users_with_patients(users: DataFrame, patients: DataFrame) -> DataFrame:
    """Users assigned to at least one patient, with how many."""
    per = _patients_per_instructor(patients).withColumnRenamed("profissional_id", "id")
    return users.join(per, "id", "inner").select("id", "nome", F.col("patient_rows").alias("patient_count"))


def _month_end(day: dt.date) -> dt.date:
    nxt = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return nxt - dt.timedelta(days=1)
