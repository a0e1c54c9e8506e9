"""Closing a month: one statement per instructor, and the lists of loose ends behind it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.calendar import as_date
from lessonbook.operators.history import owed_makeups
from lessonbook.operators.kpis import instructor_monthly_earnings
from lessonbook.operators.reports import instructor_names
from lessonbook.operators.schedule import scheduled_without_record
from lessonbook.operators.scope import Viewer
from lessonbook.sources.schemas import MONEY_SUM

COUNTS = ["patients", "lessons", "drop_ins", "unpriced", "makeups_owed", "unrecorded"]
AMOUNTS = ["ganho_periodo", "drop_in_income"]
ITEM = ["id", "patient_id", "profissional_id", "date", "notes"]


def close_month(patients: DataFrame, users: DataFrame, attendance: DataFrame,
                month: str | dt.date) -> dict[str, DataFrame]:
    """The statement of ``month`` and its lists: unpriced drop-ins, owed make-ups, unrecorded lessons.

    A statement has a row for every instructor with an active client or a
    lesson record in the month; clients without an instructor form their own
    group. Records without a stored client count nowhere.
    """
    first = as_date(month).replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    owners = patients.select(F.col("id").alias("patient_id"), "profissional_id")
    rows = attendance.where(F.col("date").between(F.lit(first), F.lit(last))).join(owners, "patient_id")
    drop_in = F.col("tipo") == "avulso"
    unpriced = rows.where(drop_in & F.col("valor").isNull()).select(*ITEM)
    owed = owed_makeups(rows).select(*ITEM)
    unrecorded = scheduled_without_record(patients, attendance, first, last, Viewer.manager())

    earnings = instructor_monthly_earnings(patients, users, attendance, first, first).select(
        "profissional_id", "patients", "lessons", "ganho_periodo")
    drop_ins = rows.groupBy("profissional_id").agg(
        F.count_if(drop_in).alias("drop_ins"), F.count_if(drop_in & F.col("valor").isNull()).alias("unpriced"),
        F.sum(F.when(drop_in, F.col("valor"))).cast(MONEY_SUM).alias("drop_in_income"))
    parts = [earnings, drop_ins,
             owed.groupBy("profissional_id").agg(F.count(F.lit(1)).alias("makeups_owed")),
             unrecorded.groupBy("profissional_id").agg(F.count(F.lit(1)).alias("unrecorded"))]
    # Grouping the stacked parts keeps the null instructor together, which a join would not.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = stacked.groupBy("profissional_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in AMOUNTS])
    statement = totals.join(instructor_names(users), "profissional_id", "left").select(
        "profissional_id", "profissional_nome", "patients", "lessons", "ganho_periodo", "drop_ins",
        "drop_in_income", "unpriced", "makeups_owed", "unrecorded")
    return {"statement": statement, "unpriced_drop_ins": unpriced, "owed_makeups": owed,
            "unrecorded_lessons": unrecorded}
