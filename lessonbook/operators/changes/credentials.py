"""Device credential registrations and removals in batch.

Removals apply first, then registrations in seq order: a credential id may
be registered once, by the lowest seq, unless it is still stored. A
registration without a patient or a credential id is invalid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.operators.changes.common import (
    exists_flag, field, first_label, instant, keep_extreme, largest_id, outcomes,
)

# Device name given to a credential registered without one.
DEFAULT_DEVICE = "Dispositivo"
CREDENTIAL_COLUMNS = ["id", "patient_id", "credential_id", "counter", "device_name", "created_at", "last_used_at"]


def apply_credential_changes(requests: DataFrame, patients: DataFrame, credentials: DataFrame,
                             as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Remove credentials whose id and patient both match a delete; then register new ones."""
    deletes = requests.where(F.col("route") == "credential_delete").select(
        "seq", B.try_cast(F.col("path_id1"), "bigint").alias("patient_id"),
        F.col("path_id2").alias("credential_id"))
    matched = credentials.join(deletes.select("patient_id", "credential_id").distinct(),
                               ["patient_id", "credential_id"], "left_semi")
    kept = credentials.join(matched.select("id"), "id", "left_anti")
    pairs = matched.select("patient_id", "credential_id").distinct().withColumn("_hit", F.lit(True))
    delete_outcomes = outcomes(deletes.join(pairs, ["patient_id", "credential_id"], "left"),
                               F.when(F.col("_hit"), "deleted").otherwise("not_found"))

    regs = requests.where(F.col("route") == "credential_register").select(
        "seq", B.whole_number(field("patientId")).alias("patient_id"),
        B.scalar_text(B.field(F.col("doc"), "$.credential.id")).alias("credential_id"),
        (~F.col("is_object") | B.is_missing(field("patientId"))).alias("_no_patient"),
        B.text(field("deviceName")).alias("device_name"))
    known = exists_flag(patients, "id", "_known").withColumnRenamed("id", "patient_id")
    still = exists_flag(kept, "credential_id", "_stored")
    checked = regs.join(known, "patient_id", "left").join(still, "credential_id", "left")
    invalid = F.col("_no_patient") | (F.coalesce("credential_id", F.lit("")) == "")
    fine = ~invalid & F.col("_known").isNotNull() & F.col("_stored").isNull()
    winners = keep_extreme(checked.where(fine), ["credential_id"], highest=False)
    base = largest_id(credentials)
    new = winners.select(
        (F.lit(base) + F.col("seq")).alias("id"), "patient_id", "credential_id", F.lit(0).alias("counter"),
        F.when(F.coalesce(F.col("device_name"), F.lit("")) == "", F.lit(DEFAULT_DEVICE))
        .otherwise(F.col("device_name")).alias("device_name"),
        instant(as_of).alias("created_at"), F.lit(None).cast("timestamp").alias("last_used_at"))
    table = kept.select(*CREDENTIAL_COLUMNS).unionByName(new.select(*CREDENTIAL_COLUMNS))
    labelled = checked.join(winners.select("seq", F.lit(True).alias("_won")), "seq", "left")
    label = first_label(
        (invalid, "invalid"), (F.col("_known").isNull(), "not_found"),
        (F.col("_won").isNull(), "conflict"), default="registered")
    return table, delete_outcomes.unionByName(outcomes(labelled, label))
