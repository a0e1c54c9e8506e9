"""Nested patient documents: export to and import from the document shape.

A patient document carries the patient's attendance and progress notes as
arrays, newest first. Exporting groups each child table by patient once
(before the join, so the two child tables never multiply each other) and
sorts each array in place. Importing the old document store flattens the
arrays back into rows with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonbook.functions.body import try_cast
from lessonbook.functions.text import plan_type, sorted_map_json
from lessonbook.operators.changes.common import settle_frame
from lessonbook.operators.reports import instructor_names
from lessonbook.operators.scope import INSTRUCTOR, Viewer, scope_patients
from lessonbook.sources.schemas import ATTENDANCE, EVOLUTIONS, MONEY, PERCENT

ATTENDANCE_ITEM = ["id", "date", "status", "notes", "tipo", "valor", "reposto", "makeup_origin_id"]
EVOLUTION_ITEM = ["id", "date", "eva", "exercises", "notes", "author"]


def _newest_first(rows: DataFrame, item: Column, name: str) -> DataFrame:
    """Per patient: an array of ``item`` sorted by date, then id, both descending."""
    keyed = rows.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.struct(F.col("date").alias("k1"), F.col("id").alias("k2"), item.alias("v")).alias("e"))
    grouped = keyed.groupBy("patient_id").agg(F.collect_list("e").alias("_l"))
    return grouped.select("patient_id", F.transform(F.sort_array("_l", asc=False), lambda x: x["v"]).alias(name))


def patient_documents(patients: DataFrame, users: DataFrame, attendance: DataFrame, evolutions: DataFrame,
                      viewer: Viewer) -> DataFrame:
    """One nested document per patient in scope; empty arrays when a patient has no rows."""
    att_item = F.struct(*[F.col(c) for c in ATTENDANCE_ITEM])
    evo_item = F.struct(*[sorted_map_json(F.col(c)).alias(c) if c == "exercises" else F.col(c)
                          for c in EVOLUTION_ITEM])
    att = _newest_first(attendance, att_item, "attendance")
    evo = _newest_first(evolutions, evo_item, "evolutions")
    scoped = scope_patients(patients, viewer).join(instructor_names(users), "profissional_id", "left")
    joined = (
        scoped.join(att.withColumnRenamed("patient_id", "id"), "id", "left")
        .join(evo.withColumnRenamed("patient_id", "id"), "id", "left")
    )
    empty_att = F.array().cast(joined.schema["attendance"].dataType)
    empty_evo = F.array().cast(joined.schema["evolutions"].dataType)
    return joined.select(
        "id", "nome", plan_type(F.col("tipo")).alias("tipo"), "profissional_id", "profissional_nome", "valor",
        "ganho", F.coalesce("attendance", empty_att).alias("attendance"),
        F.coalesce("evolutions", empty_evo).alias("evolutions"))


def flatten_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(attendance rows, note rows) of exported documents, with the patient id on every row."""
    att = documents.select(F.col("id").alias("patient_id"), F.inline("attendance"))
    evo = documents.select(F.col("id").alias("patient_id"), F.inline("evolutions"))
    return att, evo


def _legacy_day(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def _size_or_zero(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def flatten_legacy_documents(documents: DataFrame, keep: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Split old-store documents into patient, attendance and note rows; child ids stay text.

    Numbers that do not fit their column become null. ``keep`` names further
    columns to carry with the patients.
    """
    patients = documents.select(
        *keep, "id", "nome", "profissional", F.lit("fixo").alias("tipo"), "dias", "horarios",
        try_cast("valor", MONEY).alias("valor"), try_cast("porcentagem", PERCENT).alias("porcentagem"),
        try_cast("base", MONEY).alias("base"), try_cast("ganho", MONEY).alias("ganho"),
        _legacy_day(F.col("data_inicio")).alias("data_inicio"), _legacy_day(F.col("data_fim")).alias("data_fim"),
        F.try_to_timestamp(F.col("createdAt")).alias("created_at"),
        F.try_to_timestamp(F.col("updatedAt")).alias("updated_at"),
        _size_or_zero(F.col("attendance")).alias("attendance_count"),
        _size_or_zero(F.col("evolutions")).alias("evolution_count"),
    )
    attendance = documents.select(F.col("id").alias("document_id"), F.inline("attendance")).select(
        "document_id", F.col("id").alias("child_id"), "date", "status", "notes")
    evolutions = documents.select(F.col("id").alias("document_id"), F.inline("evolutions")).select(
        "document_id", F.col("id").alias("child_id"), "date", "eva", "exercises", "notes", "author")
    return {"patients": patients, "attendance": attendance, "evolutions": evolutions}


def dense_ids(df: DataFrame, order: str, base: int, name: str = "new_id") -> DataFrame:
    """Add ``name`` = base + 1, 2, ... in ``order`` without moving all rows to one task.

    Rows are range-partitioned and sorted by ``order``; each partition's offset
    is the number of rows in the partitions before it, taken from a per-partition
    count table, so numbering is exact and gap-free.

    The partitioned rows are stored once and both uses read that copy. Two
    range shuffles may sample different bounds, and offsets from one would not
    fit the rows of the other. Tables derived from the result share its ids.
    """
    ranged = df.repartitionByRange(order).sortWithinPartitions(order)
    tagged = settle_frame(ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()))
    starts = tagged.groupBy("_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per partition: this small table is the only one ordered as a whole.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    return numbered.withColumn(
        name, (F.lit(base) + F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).cast("bigint")
    ).drop("_part", "_mono", "_first", "_offset")


REQUIRED = ["nome", "dias", "valor", "porcentagem", "base", "ganho", "data_inicio"]
STATUSES = ["present", "absent", "makeup"]
DOCUMENT = ["source", "document_id"]


def _reason(*checks: tuple[Column, str]) -> Column:
    """The name of the first check that a record fails; null for a record that fits."""
    return F.coalesce(*[F.when(F.coalesce(failed, F.lit(True)), F.lit(name)) for failed, name in checks])


def _children(documents: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The elements of one child array with their place in it, and the new patient of their document."""
    items = documents.select(*DOCUMENT, F.posexplode(name).alias("place", "item")).select(*DOCUMENT, "place", "item.*")
    return items.join(ids, DOCUMENT, "left")


def migrate_legacy_documents(stores: dict[str, DataFrame], users: DataFrame, patients: DataFrame,
                             attendance: DataFrame, evolutions: DataFrame, bases: dict[str, int]) -> dict[str, DataFrame]:
    """Move old-store documents into the current tables with new ids.

    ``stores`` maps a name to its documents; ``bases`` holds the largest stored
    id of each table. A document moves when its required fields can be typed.
    Its instructor is the one user with that role and exactly that name; with
    none or several the patient stays unassigned. A patient has one regular
    lesson per day: of several records the first in the document is kept.
    What does not move is returned under ``quarantine`` with the reason.
    """
    documents = reduce(DataFrame.unionByName, [
        docs.withColumn("source", F.lit(name)).withColumn("document_id", F.col("id")) for name, docs in stores.items()])
    typed = flatten_legacy_documents(documents, DOCUMENT)["patients"]
    checked = typed.withColumn("reason", _reason(*[(F.col(c).isNull(), f"document.{c}") for c in REQUIRED]))
    named = users.where(F.col("role") == INSTRUCTOR).groupBy(F.col("nome").alias("profissional")).agg(
        F.min("id").alias("profissional_id"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n")
    fitting = checked.where(F.col("reason").isNull()).withColumn("_key", F.concat_ws("/", *DOCUMENT))
    docs = dense_ids(fitting, "_key", bases["patients"], "patient_id").join(named, "profissional", "left")
    ids = docs.select(*DOCUMENT, "patient_id")
    new_patients = docs.select(
        F.col("patient_id").alias("id"), "nome", "tipo", "profissional_id", "dias", "horarios", "valor",
        "porcentagem", "base", "ganho", F.lit(None).cast(MONEY).alias("ganho_fixo"), "data_inicio",
        "data_fim", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"))

    lessons = _children(documents, ids, "attendance").withColumn("day", _legacy_day(F.col("date"))).withColumn(
        "reason", _reason((F.col("patient_id").isNull(), "document"), (F.col("day").isNull(), "date"),
                          (~F.col("status").isin(*STATUSES), "status")))
    good = lessons.where(F.col("reason").isNull())
    first = good.groupBy("patient_id", "day").agg(F.min("place").alias("place"))
    att = dense_ids(good.join(first, ["patient_id", "day", "place"], "left_semi"), "patient_id",
                    bases["attendance"])
    repeated = good.join(first, ["patient_id", "day", "place"], "left_anti").withColumn("reason", F.lit("repeated day"))
    new_attendance = att.select(
        F.col("new_id").alias("id"), "patient_id", F.col("day").alias("date"), "status", "notes",
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit("regular").alias("tipo"),
        F.lit(None).cast(MONEY).alias("valor"), F.lit(False).alias("reposto"),
        F.lit(None).cast("bigint").alias("makeup_origin_id"))

    notes = _children(documents, ids, "evolutions").withColumn("day", _legacy_day(F.col("date"))).withColumn(
        "reason", _reason((F.col("patient_id").isNull(), "document"), (F.col("day").isNull(), "date"),
                          (F.col("notes").isNull(), "notes")))
    evo = dense_ids(notes.where(F.col("reason").isNull()), "patient_id", bases["evolutions"])
    new_evolutions = evo.select(
        F.col("new_id").alias("id"), "patient_id",
        F.coalesce(F.try_to_timestamp(F.col("date")).cast("timestamp_ntz"), F.col("day").cast("timestamp_ntz"))
        .alias("date"),
        "eva", "exercises", "notes", F.coalesce("author", F.lit("Desconhecido")).alias("author"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias(name))

    id_map = docs.select(*DOCUMENT, "patient_id", "profissional_id").join(
        counted(att, "attendance_count"), "patient_id", "left").join(
        counted(evo, "evolution_count"), "patient_id", "left").select(
        *DOCUMENT, "patient_id", "profissional_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("attendance_count", "evolution_count")])

    def rejected(rows: DataFrame, kind: str) -> DataFrame:
        content = F.to_json(F.struct(*[c for c in rows.columns if c not in (*DOCUMENT, "reason", "patient_id", "day")]))
        return rows.where(F.col("reason").isNotNull()).select(
            *DOCUMENT, F.lit(kind).alias("kind"), "reason", content.alias("record"))

    return {
        "id_map": id_map,
        "patients": patients.unionByName(new_patients.select(*patients.columns)),
        "attendance": attendance.unionByName(new_attendance.select(*[f.name for f in ATTENDANCE.fields])),
        "evolutions": evolutions.unionByName(new_evolutions.select(*[f.name for f in EVOLUTIONS.fields])),
        "quarantine": reduce(DataFrame.unionByName, [
            rejected(checked, "document"), rejected(lessons, "attendance"), rejected(repeated, "attendance"),
            rejected(notes, "evolution")]),
    }
