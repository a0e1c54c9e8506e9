"""Bookkeeping jobs: the reporting tables, the monthly close and the plan history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.operators import mart, month_close
from lessonbook.operators.plan_changes import plan_changes_monthly as count_changes
from lessonbook.operators.plan_history import plan_history as rebuild_plans
from lessonbook.plans import defaults as d
from lessonbook.session import run_folder
from lessonbook.sources.monthly import read_months, write_months
from lessonbook.sources.requests import parse_requests
from lessonbook.sources.sinks import MONTH, publish, read_back, write_table
from lessonbook.sources.tables import StudioTables


def build_lesson_mart(spark: SparkSession, location: str) -> DataFrame:
    """Write lessons by month, instructors, clients and quarantined records; returns the lessons."""
    t = StudioTables(spark, location)
    job = "build_lesson_mart"
    folder = run_folder(spark, job)
    bad = publish(spark, mart.bad_lessons(t.attendance, t.patients), job, "quarantine", folder=folder)
    clients = publish(spark, mart.clients(t.patients, t.users), job, "clients", folder=folder)
    publish(spark, t.users.select(F.col("id").alias("profissional_id"), "nome", "role"), job, "instructors",
            folder=folder)
    lessons = mart.lessons(t.attendance, bad, clients)
    by_month = lessons.withColumn(MONTH, F.trunc("date", "month"))
    path = write_table(by_month, f"{folder}/lessons", partition_by=[MONTH])
    return read_back(spark, by_month, path).drop(MONTH)


def close_month(spark: SparkSession, location: str, month: dt.date = d.PERIOD_START,
                books: str | None = None) -> DataFrame:
    """Close a month in ``books`` (a new folder unless given) and return its statement.

    Closing a month again replaces that month only.
    """
    t = StudioTables(spark, location)
    books = books or run_folder(spark, "close_month")
    first = month.replace(day=1)
    for name, rows in month_close.close_month(t.patients, t.users, t.attendance, first).items():
        write_months(rows.withColumn(MONTH, F.lit(first)), f"{books}/{name}", [first])
    return read_months(spark, f"{books}/statement", [first]).drop(MONTH)


def plan_history(spark: SparkSession, location: str) -> DataFrame:
    """Write every client's plan history, to see which price held when."""
    t = StudioTables(spark, location)
    return publish(spark, rebuild_plans(parse_requests(t.request_log), t.patients), "plan_history")


def plan_changes_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Price rises, price cuts and plan switches per month and instructor, over both parts of the request log."""
    t = StudioTables(spark, location)
    # The recent part comes after all of the first, whatever its numbers.
    last = t.request_log.agg(F.max("seq")).first()[0] or 0
    recent = t.request_log_recent.withColumn("seq", F.col("seq") + last)
    history = rebuild_plans(parse_requests(t.request_log.unionByName(recent)), t.patients)
    return count_changes(publish(spark, history, "plan_changes_monthly", "history"))
