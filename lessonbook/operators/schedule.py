"""Weekly schedules: lesson days, unrecorded lessons and the timetable grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.calendar import as_date, enrolled_on, weekday_key
from lessonbook.operators.scope import Viewer, scope_patients


def has_class_on_date(patients: DataFrame, day: str | dt.date) -> DataFrame:
    """Per patient: whether ``day``'s weekday is in the schedule and inside the enrolment."""
    d = F.lit(as_date(day))
    scheduled = F.coalesce(F.array_contains(F.col("dias"), weekday_key(d)), F.lit(False))
    enrolled = F.coalesce(enrolled_on(F.col("data_inicio"), F.col("data_fim"), d), F.lit(False))
    return patients.select(F.col("id").alias("patient_id"), (scheduled & enrolled).alias("has_class"))


def scheduled_days(patients: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per patient and scheduled lesson day in ``[start, end]`` inside the enrolment.

    Each patient expands only over the days of its own enrolment that fall in
    the period, so the output is exactly the scheduled lesson days.
    """
    lo = F.greatest(F.col("data_inicio"), F.lit(start))
    hi = F.least(F.coalesce(F.col("data_fim"), F.lit(end)), F.lit(end))
    days = F.when(lo <= hi, F.sequence(lo, hi))
    expanded = patients.select("*", F.explode(days).alias("date"))
    return expanded.where(F.coalesce(F.array_contains(F.col("dias"), weekday_key(F.col("date"))), F.lit(False)))


def scheduled_without_record(patients: DataFrame, attendance: DataFrame, start: str | dt.date,
                             end: str | dt.date, viewer: Viewer) -> DataFrame:
    """Scheduled lesson days in ``[start, end]`` with no attendance row of any kind."""
    start, end = as_date(start), as_date(end)
    pats = scope_patients(patients, viewer).select(
        F.col("id").alias("patient_id"), "profissional_id", "dias", "data_inicio", "data_fim")
    days = scheduled_days(pats, start, end).select("patient_id", "date", "profissional_id")
    recorded = attendance.where(F.col("date").between(F.lit(start), F.lit(end))).select("patient_id", "date")
    return days.join(recorded, ["patient_id", "date"], "left_anti")


def weekly_timetable(patients: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Booked slots per instructor, weekday and time for patients enrolled on ``as_of``."""
    d = F.lit(as_date(as_of))
    enrolled = patients.where(enrolled_on(F.col("data_inicio"), F.col("data_fim"), d))
    slots = enrolled.select(
        "id", "profissional_id", "horarios", F.explode(F.array_distinct("dias")).alias("weekday")
    ).where(F.col("weekday").isNotNull())
    slots = slots.withColumn("time", F.try_element_at(F.col("horarios"), F.col("weekday")))
    return slots.groupBy("profissional_id", "weekday", "time").agg(F.count(F.lit(1)).alias("patients"))
