"""What changes of clients' plans do to earnings, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.operators.checkin import utc_day
from lessonbook.sources.schemas import MONEY_SUM


def plan_changes_monthly(history: DataFrame) -> DataFrame:
    """Per month and instructor: changes, plan switches, price rises and cuts, and their effect on earnings.

    ``history`` has one row per client and version, as ``plan_history`` gives it.
    Each version after the first is compared with the one before it and counts
    for its own instructor, in the month in which it starts. A missing plan type is
    ``fixo``. Earnings of ``convenio`` plans are per lesson, so their effect is
    summed apart, and switches into or out of them add to neither sum.
    """
    kind = F.coalesce(F.nullif("tipo", F.lit("")), F.lit("fixo"))
    before = history.select("patient_id", (F.col("version") + 1).alias("version"), kind.alias("old_tipo"),
                            F.col("valor").alias("old_valor"), F.col("ganho").alias("old_ganho"))
    changed = history.withColumn("tipo", kind).join(before, ["patient_id", "version"])
    same = F.col("tipo") == F.col("old_tipo")
    effect = F.col("ganho") - F.col("old_ganho")
    per_lesson = [(F.col(c) == "convenio") for c in ("tipo", "old_tipo")]

    def total(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, effect)), F.lit(0)).cast(MONEY_SUM)

    return changed.groupBy(F.trunc(utc_day(F.col("valid_from")), "month").alias("month"), "profissional_id").agg(
        F.count("*").alias("changes"), F.count_if(~same).alias("plan_switches"),
        F.count_if(same & (F.col("valor") > F.col("old_valor"))).alias("price_rises"),
        F.count_if(same & (F.col("valor") < F.col("old_valor"))).alias("price_cuts"),
        total(~per_lesson[0] & ~per_lesson[1]).alias("monthly_effect"),
        total(per_lesson[0] & per_lesson[1]).alias("lesson_effect"))
