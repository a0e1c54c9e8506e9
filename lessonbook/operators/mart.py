"""Reporting tables: clean lessons, their instructors and clients, and the records set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.calendar import enrolled_on, weekday_key
from lessonbook.functions.text import plan_type
from lessonbook.operators.pricing import PER_LESSON
from lessonbook.operators.reports import is_lesson

STATUSES = ["present", "absent", "makeup"]
LESSON_TYPES = ["regular", "avulso"]


def bad_lessons(attendance: DataFrame, patients: DataFrame) -> DataFrame:
    """Attendance rows that no report should count, with the ``reason``.

    A row is bad when its client, status or type is unknown. Of good rows that
    share client, day and type, all but the one with the smallest id are
    repeats.
    """
    known = patients.select(F.col("id").alias("patient_id"), F.lit(True).alias("_known"))
    kind = F.coalesce("tipo", F.lit("regular"))
    checked = attendance.join(known, "patient_id", "left").withColumn(
        "reason",
        F.when(F.col("patient_id").isNull(), "no client").when(F.col("_known").isNull(), "unknown client")
        .when(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)), "unknown status")
        .when(~kind.isin(*LESSON_TYPES), "unknown type")).drop("_known")
    good = checked.where(F.col("reason").isNull())
    kept = good.groupBy("patient_id", "date", kind).agg(F.min("id").alias("id")).select("id")
    repeats = good.join(kept, "id", "left_anti").withColumn("reason", F.lit("repeated"))
    columns = [*attendance.columns, "reason"]
    return checked.where(F.col("reason").isNotNull()).select(*columns).unionByName(repeats.select(*columns))


def clients(patients: DataFrame, users: DataFrame) -> DataFrame:
    """Every client with plan and schedule; the instructor is null when no such user exists."""
    staff = users.select(F.col("id").alias("profissional_id"), F.lit(True).alias("_staff"))
    return patients.join(staff, "profissional_id", "left").select(
        F.col("id").alias("patient_id"), "nome", F.when(F.col("_staff"), F.col("profissional_id"))
        .alias("profissional_id"), plan_type(F.col("tipo")).alias("plano"), "dias", "data_inicio", "data_fim", "ganho")


def lessons(attendance: DataFrame, bad: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per clean attendance row with instructor, plan, schedule and the day a make-up was settled."""
    settled = attendance.where(F.col("makeup_origin_id").isNotNull()).groupBy(
        F.col("makeup_origin_id").alias("id")).agg(F.min("date").alias("settled_on"))
    rows = attendance.select("id", "patient_id", "date", "status", F.coalesce("tipo", F.lit("regular")).alias("tipo"),
                             "valor").join(bad.select("id"), "id", "left_anti")
    joined = rows.join(settled, "id", "left").join(clients, "patient_id")
    scheduled = F.coalesce(F.array_contains("dias", weekday_key(F.col("date"))), F.lit(False)) & F.coalesce(
        enrolled_on(F.col("data_inicio"), F.col("data_fim"), F.col("date")), F.lit(False))
    return joined.select(
        F.col("id").alias("lesson_id"), "patient_id", "profissional_id", "date", "status", "tipo", "valor", "plano",
        scheduled.alias("scheduled"), "settled_on",
        F.when((F.col("plano") == PER_LESSON) & is_lesson(F.col("status")), F.col("ganho")).alias("ganho_aula"))
