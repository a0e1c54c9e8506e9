"""History, schedule and directory jobs over the stored studio tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lessonbook.operators import history, lookups, schedule
from lessonbook.operators.scope import Viewer
from lessonbook.plans import defaults as d
from lessonbook.sources.tables import StudioTables


def attendance_history(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return history.attendance_history(t.patients, t.attendance, viewer)


def evolution_history(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return history.evolution_history(t.patients, t.evolutions, viewer)


def latest_evolutions(spark: SparkSession, location: str, k: object = history.DEFAULT_TOP_K,
                      viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return history.latest_evolutions(t.patients, t.evolutions, viewer, k)


def attendance_on_date(spark: SparkSession, location: str, day: dt.date = d.REPORT_DAY,
                       viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return history.attendance_on_date(t.patients, t.attendance, day, viewer)


def drop_ins_in_period(spark: SparkSession, location: str, start: dt.date = d.DROP_IN_START,
                       end: dt.date = d.DROP_IN_END, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return history.drop_ins_in_period(t.patients, t.attendance, start, end, viewer)


def pending_makeups(spark: SparkSession, location: str, ref_date: dt.date = d.MAKEUP_REF_DATE,
                    viewer: Viewer = d.INSTRUCTOR_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return history.pending_makeups(t.patients, t.attendance, ref_date, viewer)


def makeup_backlog(spark: SparkSession, location: str, as_of: dt.date = d.BACKLOG_AS_OF,
                   viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return history.makeup_backlog(t.patients, t.attendance, as_of, viewer)


def makeup_ledger(spark: SparkSession, location: str) -> DataFrame:
    return history.makeup_ledger(StudioTables(spark, location).attendance)


def has_class_on_date(spark: SparkSession, location: str, day: dt.date = d.REPORT_DAY) -> DataFrame:
    return schedule.has_class_on_date(StudioTables(spark, location).patients, day)


def scheduled_without_record(spark: SparkSession, location: str, start: dt.date = d.PERIOD_START,
                             end: dt.date = d.PERIOD_END, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    t = StudioTables(spark, location)
    return schedule.scheduled_without_record(t.patients, t.attendance, start, end, viewer)


def weekly_timetable(spark: SparkSession, location: str, as_of: dt.date = d.REPORT_DAY) -> DataFrame:
    return schedule.weekly_timetable(StudioTables(spark, location).patients, as_of)


def user_directory(spark: SparkSession, location: str) -> DataFrame:
    return lookups.user_directory(StudioTables(spark, location).users)


def patient_credentials(spark: SparkSession, location: str) -> DataFrame:
    t = StudioTables(spark, location)
    return lookups.patient_credentials(t.patients, t.biometric_credentials)
