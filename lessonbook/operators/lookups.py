"""Directory reads and key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_directory(users: DataFrame) -> DataFrame:
    """All staff users, without any secret column."""
    return users.select("id", "nome", "email", "role", "created_at", "updated_at")


def patient_credentials(patients: DataFrame, credentials: DataFrame) -> DataFrame:
    """Registered devices per patient; a patient with none gets one row that cannot identify."""
    creds = credentials.select("patient_id", "credential_id", "device_name", "counter", "created_at",
                               "last_used_at")
    pats = patients.select(F.col("id").alias("patient_id"))
    joined = pats.join(creds, "patient_id", "left")
    return joined.withColumn("can_identify", F.col("credential_id").isNotNull())


def lookup_by_key(keys: DataFrame, table: DataFrame, key: str, table_key: str = "id",
                  found: str = "found") -> DataFrame:
    """Each key row with the matching table row and a ``found`` flag (a left join)."""
    hits = table.withColumn("_hit", F.lit(True)).withColumnRenamed(table_key, key)
    joined = keys.join(hits, key, "left")
    return joined.withColumn(found, F.coalesce("_hit", F.lit(False))).drop("_hit")
