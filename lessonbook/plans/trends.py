"""Trend report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lessonbook.operators import checkin, engagement, progress, trends
from lessonbook.operators.scope import Viewer
from lessonbook.plans import defaults as d
from lessonbook.plans.checkins import prepared_attempts
from lessonbook.sources.tables import StudioTables


def enrolment_churn_monthly(spark: SparkSession, location: str, first_month: dt.date = d.FIRST_MONTH,
                            last_month: dt.date = d.LAST_MONTH) -> DataFrame:
    """Enrolments started, ended and active per month, instructor and plan type."""
    return trends.enrolment_churn_monthly(StudioTables(spark, location).patients, first_month, last_month)


def makeup_settlement_rate(spark: SparkSession, location: str, first_month: dt.date = d.FIRST_MONTH,
                           last_month: dt.date = d.LAST_MONTH) -> DataFrame:
    """Make-ups owed and settled within 30 days, per instructor and month."""
    t = StudioTables(spark, location)
    return trends.makeup_settlement_rate(t.patients, t.attendance, first_month, last_month)


def credential_activity_daily(spark: SparkSession, location: str) -> DataFrame:
    """Check-in attempts, uses, recorded presences and refusals per credential and day."""
    t, attempts, matched = prepared_attempts(spark, location, "credential_activity_daily")
    outcomes = checkin.classify_all(attempts, matched, t.biometric_credentials, t.patients,
                                    checkin.stored_days(t.attendance))
    return trends.credential_activity_daily(outcomes)


def instructor_utilisation_weekly(spark: SparkSession, location: str, start: dt.date = d.PERIOD_START,
                                  end: dt.date = d.PERIOD_END) -> DataFrame:
    """Scheduled slots against recorded lessons per instructor and week, to see unused capacity."""
    t = StudioTables(spark, location)
    return engagement.instructor_utilisation_weekly(t.patients, t.attendance, start, end)


def lapsing_clients(spark: SparkSession, location: str, as_of: dt.date = d.BACKLOG_AS_OF,
                    viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """When each enrolled client last came and what they missed since, to call those drifting away."""
    t = StudioTables(spark, location)
    return engagement.lapsing_clients(t.patients, t.attendance, as_of, viewer)


def pain_response_by_plan(spark: SparkSession, location: str) -> DataFrame:
    """Change in pain from a client's first to latest month of notes, by plan type and instructor."""
    t = StudioTables(spark, location)
    return progress.pain_response_by_plan(t.patients, t.evolutions)


def exercise_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Use of every exercise and how pain moves by the client's next note."""
    return progress.exercise_outcomes(StudioTables(spark, location).evolutions)
