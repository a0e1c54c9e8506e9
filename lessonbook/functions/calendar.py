"""Dates, weekdays and months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Weekday keys used in patient schedules, Sunday first, as Spark's dayofweek counts (1 = Sunday).
WEEKDAY_KEYS = ["dom", "seg", "ter", "qua", "qui", "sex", "sab"]

# Keys a schedule may hold: Monday to Saturday.
SCHEDULE_KEYS = ["seg", "ter", "qua", "qui", "sex", "sab"]


def weekday_key(day: Column) -> Column:
    """The schedule key of a date: ``seg`` for Monday ... ``dom`` for Sunday."""
    keys = F.array(*[F.lit(k) for k in WEEKDAY_KEYS])
    return F.element_at(keys, F.dayofweek(day))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def enrolled_on(patients_start: Column, patients_end: Column, day: Column) -> Column:
    """The day lies inside the enrolment, both ends included; an open end never ends."""
    return (patients_start <= day) & (patients_end.isNull() | (day <= patients_end))


def overlaps(start_col: Column, end_col: Column, start: Column, end: Column) -> Column:
    """Enrolment overlaps ``[start, end]``: begins by the end, ends (if ever) after the start."""
    return (start_col <= end) & (end_col.isNull() | (end_col >= start))


def month_starts(spark: SparkSession, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """One row per calendar month in the range: ``month`` (first day) and ``month_end`` (last day).

    The range is generated by Spark from the two parameters; its size is the
    number of months asked for, never the size of the data.
    """
    first = as_date(first_month).replace(day=1)
    last = as_date(last_month).replace(day=1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )
    return months.withColumn("month_end", F.last_day("month"))


def month_count(first_month: str | dt.date, last_month: str | dt.date) -> int:
    first, last = as_date(first_month), as_date(last_month)
    return (last.year - first.year) * 12 + last.month - first.month + 1
