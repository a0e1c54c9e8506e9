"""Lesson counts and per-lesson earnings of every client and month, kept up to date while check-ins stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonbook.operators.changes.common import Change, largest_id, settle_frame
from lessonbook.operators.changes.stored import apply_settled, create_table
from lessonbook.sources.monthly import read_months, write_months
from lessonbook.sources.schemas import MONEY_SUM
from lessonbook.sources.sinks import MONTH
from lessonbook.sources.tables import StudioTables
from lessonbook.streaming import checkin_stream as cs

STATUSES = ("present", "absent", "makeup")


def count_months(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Records per stored client and month by status, and what the lessons given earn on a per-lesson plan."""
    counts = records.groupBy("patient_id", F.trunc("date", "month").alias(MONTH)).agg(
        *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES], F.count("*").alias("total"))
    plans = patients.select(F.col("id").alias("patient_id"), F.when(F.col("tipo") == "convenio", F.col("ganho")).alias("_fee"))
    earned = (F.col("_fee") * (F.col("present") + F.col("makeup"))).cast(MONEY_SUM)
    return counts.join(plans, "patient_id").select(
        "patient_id", MONTH, *STATUSES, "total", earned.alias("lesson_earnings"))


def create_totals(spark: SparkSession, location: str, store: str, totals: str) -> None:
    """Lay out the stored attendance by month at ``store``, and its totals at ``totals``."""
    t = StudioTables(spark, location)
    create_table(t.attendance, store)
    write_months(count_months(t.attendance, t.patients), totals, [], "patient_id")


def start_totals(spark: SparkSession, location: str, folders: cs.StreamFolders, store: str, totals: str,
                 available_now: bool = True, last_id: int | None = None) -> StreamingQuery:
    """Follow the outcomes: merge new presences into ``store`` and count their clients' months again.

    Other months and other clients keep their rows. Totals are counted from the
    store, not added up, so a repeated micro-batch gives the same ones.
    ``last_id`` is the largest id of the stored attendance, looked up if not given.
    """
    t = StudioTables(spark, location)
    newest = largest_id(t.attendance) if last_id is None else last_id

    def update(batch: DataFrame, _: int) -> None:
        fresh = settle_frame(cs.new_presences(batch, newest))
        months = apply_settled(batch.sparkSession, store, Change(t.attendance, fresh))
        if not months:
            return
        touched = fresh.select("patient_id", F.trunc("date", "month").alias(MONTH)).distinct()
        key = ["patient_id", MONTH]
        again = read_months(batch.sparkSession, store, months).join(touched, key, "left_semi")
        kept = read_months(batch.sparkSession, totals, months).join(touched, key, "left_anti")
        write_months(kept.unionByName(count_months(again, t.patients)), totals, months, "patient_id")

    return cs.follow(folders, "client_months", cs.outcome_stream(spark, folders), available_now, update)
