"""Every state a client's plan has had, rebuilt from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonbook.operators import validation
from lessonbook.operators.pricing import priced_columns
from lessonbook.operators.requests import patient_request_rows
from lessonbook.operators.sequences import with_next
from lessonbook.sources.requests import path_long

PLAN = ["tipo", "profissional_id", "valor", "porcentagem", "base", "ganho", "ganho_fixo"]
# Requests per bucket: a client's changes are ordered in ranges of the log this long.
BUCKET = 1_000_000


def plan_history(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per client and version of their plan, with the time it held.

    ``requests`` is the parsed log. Version 1 is the stored row. Every valid
    update adds a version, priced by the current rule, even if nothing
    changed. A deletion ends the last version; later requests are ignored.
    """
    updates = requests.where(F.col("route") == "patient_update")
    valid = updates.join(validation.patient_violations(updates).select("seq"), "seq", "left_anti")
    typed = patient_request_rows(valid)
    prices = priced_columns(F.col("tipo"), F.col("valor"), F.col("porcentagem"), F.col("ganho_fixo"))
    changed = typed.select(
        F.col("id").alias("patient_id"), "seq", "tipo", "profissional_id", *[c.alias(n) for n, c in prices.items()]
    ).join(updates.select("seq", "ts"), "seq")
    deleted = requests.where(F.col("route") == "patient_delete").groupBy(
        path_long("path_id1").alias("patient_id")).agg(F.min("seq").alias("end_seq"), F.min_by("ts", "seq").alias("ts"))

    known = patients.select(F.col("id").alias("patient_id"))
    before_end = changed.join(known, "patient_id", "left_semi").join(
        deleted.select("patient_id", "end_seq"), "patient_id", "left").where(
        F.col("end_seq").isNull() | (F.col("seq") < F.col("end_seq")))
    # The stored row precedes the log.
    stored = patients.select(F.col("id").alias("patient_id"), F.lit(-1).cast("bigint").alias("seq"),
                             F.lit(None).cast("timestamp").alias("ts"), *PLAN)
    ends = deleted.join(known, "patient_id", "left_semi").select("patient_id", F.col("end_seq").alias("seq"), "ts")
    states = stored.unionByName(before_end.select(*stored.columns)).withColumn("is_plan", F.lit(True)).unionByName(
        ends.withColumn("is_plan", F.lit(False)), allowMissingColumns=True)

    bucket = F.floor(F.col("seq") / BUCKET)
    timed = with_next(states, "patient_id", bucket, ["seq"], "ts", "valid_to").where("is_plan")
    return _numbered(timed.withColumn("_bucket", bucket)).select(
        "patient_id", "version", F.col("ts").alias("valid_from"), "valid_to", *PLAN)


def _numbered(states: DataFrame) -> DataFrame:
    """Add ``version``: 1, 2, ... per client by seq, counted inside buckets and offset by the earlier ones."""
    sizes = states.groupBy("patient_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("patient_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("patient_id", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("patient_id", "_bucket").orderBy("seq")
    ranked = states.repartition("patient_id", "_bucket").withColumn("_rank", F.row_number().over(within))
    return ranked.join(offsets, ["patient_id", "_bucket"]).withColumn(
        "version", (F.col("_rank") + F.col("_offset")).cast("int"))
