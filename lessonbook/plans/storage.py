"""Storage jobs: curated copies of the tables, the attendance upgrade, document export and import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.operators import documents
from lessonbook.operators.changes.common import largest_id
from lessonbook.operators.scope import Viewer
from lessonbook.plans import defaults as d
from lessonbook.session import run_folder
from lessonbook.sources import schemas
from lessonbook.sources.sinks import publish_many, write_verified
from lessonbook.sources.tables import StudioTables, scan_table

COUNTS = "table_name string, rows_read bigint, rows_written bigint"


def load_studio_tables(spark: SparkSession, location: str) -> DataFrame:
    """Copy the six stored tables, read with their declared schemas, to a curated location.

    Attendance is laid out by month. Every copy is read back and checked
    against what was read; the result counts rows read and written per table.
    """
    base = run_folder(spark, "load_studio_tables")
    counts = []
    for name in schemas.STORED:
        by_month_of = "date" if name == "attendance" else None
        _, read, written = write_verified(spark, scan_table(spark, location, name), f"{base}/{name}",
                                          by_month_of=by_month_of)
        counts.append((name, read, written))
    return spark.createDataFrame(counts, COUNTS)


def upgrade_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Backfill rows that predate drop-ins and make-ups (type regular, not settled), written by month."""
    stored = scan_table(spark, location, "attendance")
    upgraded = stored.select(
        "id", "patient_id", "date", "status", "notes", "created_at",
        F.coalesce("tipo", F.lit("regular")).alias("tipo"), "valor",
        F.coalesce("reposto", F.lit(False)).alias("reposto"), "makeup_origin_id")
    path = f"{run_folder(spark, 'upgrade_attendance')}/attendance"
    return write_verified(spark, upgraded, path, by_month_of="date")[0]


def export_patient_documents(spark: SparkSession, location: str, viewer: Viewer = d.MANAGER_VIEW) -> DataFrame:
    """Write one JSON document per patient; the export is read back and checked row by row."""
    t = StudioTables(spark, location)
    docs = documents.patient_documents(t.patients, t.users, t.attendance, t.evolutions, viewer)
    path = f"{run_folder(spark, 'export_patient_documents')}/documents"
    return write_verified(spark, docs, path, fmt="json")[0]


def flatten_legacy_documents(spark: SparkSession, location: str) -> DataFrame:
    """Split the old document store into patient, attendance and note tables; returns the patients."""
    flat = documents.flatten_legacy_documents(StudioTables(spark, location).legacy_documents)
    return publish_many(spark, "flatten_legacy_documents", flat)["patients"]


def migrate_legacy_documents(spark: SparkSession, location: str) -> DataFrame:
    """Move both exports of the old document store into the current tables; returns the old-to-new id map."""
    t = StudioTables(spark, location)
    bases = {name: largest_id(getattr(t, name)) for name in ("patients", "attendance", "evolutions")}
    stores = {name: getattr(t, name) for name in ("legacy_documents", "legacy_documents_recent")}
    out = documents.migrate_legacy_documents(stores, t.users, t.patients, t.attendance, t.evolutions, bases)
    return publish_many(spark, "migrate_legacy_documents", out)["id_map"]
