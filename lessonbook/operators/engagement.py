"""How far booked lessons are used, and which clients are drifting away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.calendar import as_date, enrolled_on
from lessonbook.operators.schedule import scheduled_days
from lessonbook.operators.scope import Viewer, scope_patients


def instructor_utilisation_weekly(patients: DataFrame, attendance: DataFrame, start: str | dt.date,
                                  end: str | dt.date) -> DataFrame:
    """Per instructor and ISO week: scheduled slots, recorded lessons, and slots used by a presence.

    Weeks are whole, from the one holding ``start`` to the one holding
    ``end``. Slots and records are first reduced to one row per patient and
    day, then to one per patient and week, and only then meet the patients.
    """
    first, last = as_date(start), as_date(end)
    monday = first - dt.timedelta(days=first.weekday())
    sunday = last + dt.timedelta(days=6 - last.weekday())
    slots = scheduled_days(patients.select(F.col("id").alias("patient_id"), "dias", "data_inicio", "data_fim"),
                           monday, sunday).select(
        "patient_id", "date", F.lit(1).alias("slot"), F.lit(0).alias("record"), F.lit(0).alias("present"))
    records = attendance.where(
        F.col("date").between(F.lit(monday), F.lit(sunday)) & F.col("patient_id").isNotNull()).select(
        "patient_id", "date", F.lit(0).alias("slot"), F.lit(1).alias("record"),
        F.when(F.col("status") == "present", 1).otherwise(0).alias("present"))
    days = slots.unionByName(records).groupBy("patient_id", "date").agg(
        F.max("slot").alias("slot"), F.sum("record").alias("records"), F.max("present").alias("present"))
    weeks = days.groupBy("patient_id", F.trunc("date", "week").alias("week")).agg(
        F.sum("slot").alias("scheduled"), F.sum("records").alias("recorded"),
        F.sum(F.col("slot") * F.col("present")).alias("used"))
    owners = patients.select(F.col("id").alias("patient_id"), "profissional_id")
    per = weeks.join(owners, "patient_id").groupBy("week", "profissional_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("scheduled", "recorded", "used")])
    rate = F.when(F.col("scheduled") > 0, F.col("used").cast("double") / F.col("scheduled"))
    return per.select("*", (F.col("scheduled") - F.col("used")).alias("unused"), rate.alias("utilisation"))


def lapsing_clients(patients: DataFrame, attendance: DataFrame, as_of: str | dt.date, viewer: Viewer) -> DataFrame:
    """Per client enrolled on ``as_of``: the last lesson attended, its age in days, and lessons missed since.

    A client who never came has no last lesson; all their missed lessons count.
    """
    day = F.lit(as_date(as_of))
    rows = attendance.where((F.col("date") <= day) & F.col("patient_id").isNotNull())
    last = rows.where(F.col("status") == "present").groupBy("patient_id").agg(F.max("date").alias("last_present"))
    # One row per patient and day, so a client with very many records stays small in the join.
    missed = rows.where(F.col("status").isin("absent", "makeup")).groupBy("patient_id", "date").agg(
        F.count(F.lit(1)).alias("missed"))
    since = missed.join(last, "patient_id", "left").where(
        F.col("last_present").isNull() | (F.col("date") > F.col("last_present"))).groupBy("patient_id").agg(
        F.sum("missed").alias("missed_since"))
    clients = scope_patients(patients, viewer).where(
        enrolled_on(F.col("data_inicio"), F.col("data_fim"), day)).select(
        F.col("id").alias("patient_id"), "profissional_id")
    return clients.join(last, "patient_id", "left").join(since, "patient_id", "left").select(
        "patient_id", "profissional_id", "last_present",
        F.datediff(day, F.col("last_present")).cast("int").alias("days_since"),
        F.coalesce("missed_since", F.lit(0)).cast("bigint").alias("missed_since"))
