"""When stored patients and their records end within a request log.

A batch applies all requests of one kind together. To give each request the
state it met on arrival, it is compared with the ``seq`` at which its target
was deleted: what is gone by then is not found. Each end is one ``min(seq)`` per key, so a busy patient or
record costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.sources.requests import path_long

# Routes whose first path id is a patient, and those whose second is a record of one.
PATIENT_ROUTES = ["patient_update", "patient_delete", "evolution_create", "credential_delete"]
RECORD_ROUTES = {"evolution": ["evolution_update", "evolution_delete"]}


def patient_ends(log: DataFrame, patients: DataFrame) -> DataFrame:
    """``id`` and ``gone_at``, the seq of the first deletion, of each stored patient that the log deletes."""
    named = log.where(F.col("route") == "patient_delete").select("seq", path_long("path_id1").alias("id"))
    return named.groupBy("id").agg(F.min("seq").alias("gone_at")).join(patients.select("id"), "id", "left_semi")


def record_ends(log: DataFrame, kind: str, records: DataFrame, ends: DataFrame) -> DataFrame:
    """``id`` and ``gone_at`` of each stored record that goes, by its own deletion or with its patient."""
    named = log.where(F.col("route") == f"{kind}_delete").select(
        path_long("path_id2").alias("id"), F.col("seq").alias("gone_at"))
    with_patient = records.select("id", F.col("patient_id")).join(
        ends.withColumnRenamed("id", "patient_id"), "patient_id").select("id", "gone_at")
    own = named.join(records.select("id"), "id", "left_semi")
    return own.unionByName(with_patient).groupBy("id").agg(F.min("gone_at").alias("gone_at"))


def on_arrival(log: DataFrame, patients_end: DataFrame, records_end: dict[str, DataFrame]) -> DataFrame:
    """The log with path ids that no longer name anything when their request arrives.

    Such an id becomes minus the request's seq, which no row has, so every
    change operator reports it as not found, after its other checks.
    """
    found = log.withColumns({
        "_patient": F.when(F.col("route").isin(*PATIENT_ROUTES), path_long("path_id1")),
        **{f"_{kind}": F.when(F.col("route").isin(*routes), path_long("path_id2"))
           for kind, routes in RECORD_ROUTES.items()}})
    late = F.lit(False)
    for name, ends in {"patient": patients_end, **records_end}.items():
        found = found.join(ends.select(F.col("id").alias(f"_{name}"), F.col("gone_at").alias(f"_{name}_end")),
                           f"_{name}", "left")
        late = late | F.coalesce(F.col("seq") > F.col(f"_{name}_end"), F.lit(False))
    nothing = (-F.col("seq")).cast("string")
    record = F.col("route").isin(*[r for routes in RECORD_ROUTES.values() for r in routes])
    return found.withColumns({
        "path_id1": F.when(late & ~record, nothing).otherwise(F.col("path_id1")),
        "path_id2": F.when(late & record, nothing).otherwise(F.col("path_id2")),
    }).select(*log.columns)
