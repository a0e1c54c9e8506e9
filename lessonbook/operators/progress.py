"""How clients' pain scores (eva, 0 to 10) move: by plan and instructor, and by exercise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions.text import plan_type
from lessonbook.operators.sequences import with_next


def _six_places(x: Column) -> Column:
    """Six places, halves away from zero; the inner rounding drops the noise of summing doubles."""
    return F.round(F.round(x, 12), 6)


def pain_response_by_plan(patients: DataFrame, evolutions: DataFrame) -> DataFrame:
    """Change in mean pain score from a client's first to latest month of scored notes.

    Clients with notes in one month only are left out. Every client weighs
    the same, however many notes they have.
    """
    scored = evolutions.where(F.col("eva").isNotNull() & F.col("patient_id").isNotNull())
    months = scored.groupBy("patient_id", F.trunc(F.to_date("date"), "month").alias("month")).agg(
        F.avg("eva").alias("mean"))
    ends = months.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("months"), F.min_by("mean", "month").alias("first"),
        F.max_by("mean", "month").alias("latest")).where("months >= 2")
    plans = patients.select(F.col("id").alias("patient_id"), plan_type(F.col("tipo")).alias("tipo"), "profissional_id")
    return ends.join(plans, "patient_id").groupBy("tipo", "profissional_id").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("latest") < F.col("first")).alias("improved"),
        _six_places(F.avg("first")).alias("mean_first"),
        _six_places(F.avg("latest")).alias("mean_latest"),
        _six_places(F.avg(F.col("latest") - F.col("first"))).alias("mean_change"))


def exercise_outcomes(evolutions: DataFrame) -> DataFrame:
    """Per apparatus and exercise: notes, clients, and the mean change of pain score by the next scored note.

    Names are compared exactly as stored. A note that names an exercise twice
    counts once for it. A note is followed when it has a score and the same
    client has a later scored note.
    """
    scored = evolutions.where(F.col("eva").isNotNull() & F.col("patient_id").isNotNull()).select(
        "id", "patient_id", "date", "eva")
    month = F.trunc(F.to_date("date"), "month")
    changes = with_next(scored, "patient_id", month, ["date", "id"], "eva", "next_eva").select(
        "id", (F.col("next_eva") - F.col("eva")).alias("change"))
    notes = evolutions.select("id", "patient_id", "exercises").where(F.size("exercises") > 0)
    named = notes.join(changes, "id", "left").select(
        "patient_id", "change", F.explode("exercises").alias("apparatus", "names")).select(
        "patient_id", "change", "apparatus", F.explode(F.array_distinct("names")).alias("exercise"))
    return named.where(F.col("exercise").isNotNull()).groupBy("apparatus", "exercise").agg(
        F.count(F.lit(1)).alias("notes"), F.count_distinct("patient_id").alias("patients"),
        F.count("change").alias("followed"), F.avg("change").alias("mean_change"))
