"""Role-scoped views of the studio tables.

An instructor (``profissional``) sees only the patients assigned to them; a
manager (``gestor``) sees every patient, unassigned ones included. Facts about
patients (attendance, notes) are scoped through their patient.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANAGER = "gestor"
INSTRUCTOR = "profissional"


@dataclass(frozen=True)
class Viewer:
    """Who is asking: a role and a user id."""

    role: str
    user_id: int | None = None

    @property
    def is_manager(self) -> bool:
        return self.role == MANAGER

    @classmethod
    def manager(cls, user_id: int | None = None) -> "Viewer":
        return cls(MANAGER, user_id)

    @classmethod
    def instructor(cls, user_id: int) -> "Viewer":
        return cls(INSTRUCTOR, user_id)


def scope_patients(patients: DataFrame, viewer: Viewer) -> DataFrame:
    """Patients the viewer may see. The test is a plain filter Spark pushes to the scan."""
    if viewer.is_manager:
        return patients
    return patients.where(F.col("profissional_id") == F.lit(viewer.user_id).cast("bigint"))


def scope_facts(facts: DataFrame, patients: DataFrame, viewer: Viewer,
                key: str = "patient_id") -> DataFrame:
    """Rows of a fact table whose patient exists and is in scope (a left semi join)."""
    visible = scope_patients(patients, viewer).select(F.col("id").alias(key))
    return facts.join(visible, on=key, how="left_semi")
