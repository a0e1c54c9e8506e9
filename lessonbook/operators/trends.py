"""Trend reports: enrolment churn, make-up settlement and device activity.

All three are grouped aggregates over whole tables: events are expanded per
row (start and end of an enrolment, months of enrolment, one check-in
attempt) and counted with partial aggregation, so no key is gathered in one
task and no pairs are formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.calendar import as_date
from lessonbook.functions.money import rate_pct
from lessonbook.functions.text import plan_type
from lessonbook.operators import checkin
from lessonbook.operators.kpis import patient_months

SETTLE_WITHIN_DAYS = 30


def _month_end(day: dt.date) -> dt.date:
    nxt = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def enrolment_churn_monthly(patients: DataFrame, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """Per month, instructor and plan type: enrolments started, ended and active in the month."""
    first = as_date(first_month).replace(day=1)
    last_end = _month_end(as_date(last_month))
    pats = patients.select("id", "profissional_id", plan_type(F.col("tipo")).alias("tipo"), "data_inicio", "data_fim")
    starts = pats.select(F.trunc("data_inicio", "month").alias("month"), "profissional_id", "tipo",
                         F.lit(1).alias("started"), F.lit(0).alias("ended"), F.lit(0).alias("active"))
    ends = pats.where(F.col("data_fim").isNotNull()).select(
        F.trunc("data_fim", "month").alias("month"), "profissional_id", "tipo",
        F.lit(0).alias("started"), F.lit(1).alias("ended"), F.lit(0).alias("active"))
    active = patient_months(pats, first, last_end).select(
        "month", "profissional_id", "tipo", F.lit(0).alias("started"), F.lit(0).alias("ended"),
        F.lit(1).alias("active"))
    events = starts.unionByName(ends).unionByName(active).where(
        F.col("month").between(F.lit(first), F.lit(last_end)))
    return events.groupBy("month", "profissional_id", "tipo").agg(
        F.sum("started").cast("bigint").alias("started"),
        F.sum("ended").cast("bigint").alias("ended"),
        F.sum("active").cast("bigint").alias("active"),
    )


def makeup_settlement_rate(patients: DataFrame, attendance: DataFrame, first_month: str | dt.date,
                           last_month: str | dt.date) -> DataFrame:
    """Per instructor and month of the missed lesson: make-ups owed, settled, settled within 30 days.

    A make-up counts as settled within 30 days when a presence links to it
    dated 0 to 30 days after it. ``settled_rate`` is the within-30-days share
    as a percentage with two places.
    """
    first = as_date(first_month).replace(day=1)
    last_end = _month_end(as_date(last_month))
    origins = attendance.where((F.col("status") == "makeup") & F.col("date").between(F.lit(first), F.lit(last_end)))
    links = attendance.where(F.col("makeup_origin_id").isNotNull()).select(
        F.col("makeup_origin_id").alias("id"), F.col("date").alias("_presence_date"))
    fast = links.join(origins.select("id", F.col("date").alias("_origin_date")), "id", "inner").where(
        F.datediff("_presence_date", "_origin_date").between(0, SETTLE_WITHIN_DAYS)).select("id").distinct()
    flagged = origins.join(fast.withColumn("_fast", F.lit(True)), "id", "left")
    owners = patients.select(F.col("id").alias("patient_id"), "profissional_id")
    per = flagged.join(owners, "patient_id", "left").groupBy(
        F.trunc("date", "month").alias("month"), "profissional_id").agg(
        F.count(F.lit(1)).alias("makeups"),
        F.count_if(F.coalesce(F.col("reposto"), F.lit(False))).alias("settled"),
        F.count_if(F.coalesce(F.col("_fast"), F.lit(False))).alias("settled_within_30_days"),
    )
    return per.withColumn("settled_rate", rate_pct(F.col("settled_within_30_days"), F.col("makeups")))


def credential_activity_daily(outcomes: DataFrame) -> DataFrame:
    """Per device credential and UTC day of use: attempts, uses, recorded presences and refusals.

    ``outcomes`` are classified check-in attempts with ``credential_id`` and
    ``ts``; a use is an attempt past the challenge, credential and signature
    checks.
    """
    rows = outcomes.where(F.col("credential_id").isNotNull()).select(
        "credential_id", checkin.utc_day(F.col("ts")).alias("day"), "outcome")
    return rows.groupBy("credential_id", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("outcome").isin(*checkin.NOT_A_USE)).alias("uses"),
        F.count_if(F.col("outcome") == "recorded").alias("recorded"),
        F.count_if(F.col("outcome").isin(*checkin.NOT_A_USE)).alias("refused"),
    )
