"""Report and dashboard jobs over the stored studio tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lessonbook.operators import kpis, pricing, reports
from lessonbook.operators.scope import Viewer
from lessonbook.plans import defaults as d
from lessonbook.sources.sinks import publish
from lessonbook.sources.tables import StudioTables


def period_financials(spark: SparkSession, location: str, start: dt.date = d.PERIOD_START,
                      end: dt.date = d.PERIOD_END, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """The studio's main financial view for a period, written as a table."""
    t = StudioTables(spark, location)
    report = reports.period_financials(t.patients, t.users, t.attendance, t.evolutions, start, end, viewer)
    return publish(spark, report, "period_financials")


def patient_roster(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """Full patient list with instructor, lifetime counts and earnings."""
    t = StudioTables(spark, location)
    return reports.patient_roster(t.patients, t.users, t.attendance, t.evolutions, viewer)


def patient_with_professional(spark: SparkSession, location: str,
                              viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """Patient details with the instructor's name, as the single-patient read shows them."""
    t = StudioTables(spark, location)
    return reports.patient_with_professional(t.patients, t.users, viewer)


def overall_kpis(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """One-row lifetime summary."""
    t = StudioTables(spark, location)
    return kpis.overall_kpis(t.patients, t.attendance, viewer)


def period_kpis(spark: SparkSession, location: str, start: dt.date = d.PERIOD_START,
                end: dt.date = d.PERIOD_END, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """One-row summary of a period."""
    t = StudioTables(spark, location)
    return kpis.period_kpis(t.patients, t.attendance, start, end, viewer)


def monthly_kpis(spark: SparkSession, location: str, first_month: dt.date = d.FIRST_MONTH,
                 last_month: dt.date = d.LAST_MONTH, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """The period summary for every month of a range."""
    t = StudioTables(spark, location)
    return kpis.monthly_kpis(spark, t.patients, t.attendance, first_month, last_month, viewer)


def instructor_monthly_earnings(spark: SparkSession, location: str, first_month: dt.date = d.FIRST_MONTH,
                                last_month: dt.date = d.LAST_MONTH) -> DataFrame:
    """Payroll per instructor and month, written partitioned by month."""
    t = StudioTables(spark, location)
    payroll = kpis.instructor_monthly_earnings(t.patients, t.users, t.attendance, first_month, last_month)
    return publish(spark, payroll, "instructor_monthly_earnings", partition_by=["month"])


def attendance_stats(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return kpis.attendance_stats(t.patients, t.attendance, viewer)


def average_pain(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return kpis.average_pain(t.patients, t.evolutions, viewer)


def pain_trend_monthly(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return kpis.pain_trend_monthly(t.patients, t.evolutions, viewer)


def professional_caseload(spark: SparkSession, location: str) -> DataFrame:
    t = StudioTables(spark, location)
    return kpis.professional_caseload(t.users, t.patients)


def professional_earnings(spark: SparkSession, location: str) -> DataFrame:
    t = StudioTables(spark, location)
    return kpis.professional_earnings(t.users, t.patients)


def users_with_patients(spark: SparkSession, location: str) -> DataFrame:
    t = StudioTables(spark, location)
    return kpis.users_with_patients(t.users, t.patients)


def price_plans(spark: SparkSession, location: str) -> DataFrame:
    """Every patient repriced by the current rule."""
    return pricing.price_plans(StudioTables(spark, location).patients)


def price_plans_legacy(spark: SparkSession, location: str) -> DataFrame:
    """Every patient repriced by the older rule."""
    return pricing.price_plans_legacy(StudioTables(spark, location).patients)


def pricing_rule_audit(spark: SparkSession, location: str) -> DataFrame:
    """Clients whose stored prices depart from the current rule."""
    return pricing.pricing_rule_audit(StudioTables(spark, location).patients)
