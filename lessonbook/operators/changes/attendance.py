"""Attendance inserts, edits, deletions, drop-in upserts and make-up settlements in batch.

The duplicate test ignores the row type: a patient may hold only one row per
day among regular rows and any request-made rows, tested against the stored
table as it was before the batch. :mod:`lessonbook.operators.changes.lesson_log`
applies requests of all kinds in the order of their arrival instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.operators.changes.common import (
    Change, exists_flag, field, first_label, gives_table, keep_extreme, largest_id, moment, outcomes, settle_frame,
)
from lessonbook.operators.validation import attendance_violations
from lessonbook.sources.requests import path_long
from lessonbook.sources.schemas import ATTENDANCE_OUT, MONEY

# Note written on a presence created to settle a make-up.
SETTLEMENT_NOTE = "Reposição registrada"


def with_faults(requests: DataFrame, routes: list[str]) -> DataFrame:
    kind = requests.where(F.col("route").isin(*routes))
    bad = attendance_violations(kind).select("seq").distinct().withColumn("_invalid", F.lit(True))
    return kind.join(bad, "seq", "left")


def notes_or_empty() -> Column:
    notes = field("notes")
    return F.when(B.is_missing(notes), F.lit("")).otherwise(B.text(notes))


def _busy_days(attendance: DataFrame) -> DataFrame:
    """Rows per patient and day."""
    return attendance.where(F.col("patient_id").isNotNull()).groupBy("patient_id", "date").agg(
        F.count(F.lit(1)).alias("_rows"))


@gives_table
def insert_attendance(requests: DataFrame, patients: DataFrame, attendance: DataFrame,
                      as_of: dt.datetime) -> tuple[Change, DataFrame]:
    """Append valid creates for known patients on days they have no row; the lowest seq wins a day."""
    reqs = with_faults(requests, ["attendance_create"]).select(
        "seq", "_invalid", path_long("path_id1").alias("patient_id"),
        B.day_prefix(field("date")).alias("date"), B.text(field("status")).alias("status"),
        notes_or_empty().alias("notes"))
    known = exists_flag(patients, "id", "_known").withColumnRenamed("id", "patient_id")
    checked = reqs.join(known, "patient_id", "left").join(
        _busy_days(attendance), ["patient_id", "date"], "left")
    fine = F.coalesce(~F.col("_invalid"), F.lit(True)) & F.col("date").isNotNull() & F.col("_known").isNotNull() \
        & F.col("_rows").isNull()
    candidates = checked.where(fine)
    winners = settle_frame(keep_extreme(candidates, ["patient_id", "date"], highest=False))
    label = first_label(
        (F.col("_invalid") | F.col("date").isNull(), "invalid"), (F.col("_known").isNull(), "not_found"),
        (F.col("_rows").isNotNull(), "conflict"), (F.col("_won").isNull(), "conflict"), default="inserted")
    labelled = checked.join(winners.select("seq", F.lit(True).alias("_won")), "seq", "left")
    base = largest_id(attendance)
    new = winners.select(
        (F.lit(base) + F.col("seq")).alias("id"), "patient_id", "date", "status", "notes",
        F.lit("regular").alias("tipo"), F.lit(None).cast(MONEY).alias("valor"), F.lit(False).alias("reposto"),
        F.lit(None).cast("bigint").alias("makeup_origin_id"),
        moment(as_of).alias("created_at"))
    return Change(attendance, new.select(*ATTENDANCE_OUT)), outcomes(labelled, label)


@gives_table
def update_attendance(requests: DataFrame, attendance: DataFrame) -> tuple[Change, DataFrame]:
    """Apply the latest valid edit per row unless another stored row holds that patient and day."""
    reqs = with_faults(requests, ["attendance_update"]).select(
        "seq", "_invalid", path_long("path_id2").alias("id"),
        B.day_prefix(field("date")).alias("new_date"), B.text(field("status")).alias("new_status"),
        notes_or_empty().alias("new_notes"))
    valid = reqs.where(F.coalesce(~F.col("_invalid"), F.lit(True)) & F.col("new_date").isNotNull())
    latest = keep_extreme(valid, ["id"], highest=True)
    rows = attendance.select("id", "patient_id", F.col("date").alias("old_date"))
    located = latest.join(rows, "id", "inner")
    busy = _busy_days(attendance).withColumnRenamed("date", "new_date")
    # A row already on the target day counts itself; any other row there is a conflict.
    with_busy = located.join(busy, ["patient_id", "new_date"], "left").withColumn(
        "_others", F.coalesce("_rows", F.lit(0)) - F.when(F.col("old_date") == F.col("new_date"), 1).otherwise(0))
    # Rows of no patient share a day with nobody.
    unowned = F.col("patient_id").isNull()
    free = keep_extreme(with_busy.where(~unowned & (F.col("_others") == 0)), ["patient_id", "new_date"], highest=False)
    accepted = settle_frame(free.unionByName(with_busy.where(unowned)))
    changed = attendance.join(accepted.select("id", "new_date", "new_status", "new_notes"), "id", "inner").select(
        "id", "patient_id", F.col("new_date").alias("date"), F.col("new_status").alias("status"),
        F.col("new_notes").alias("notes"), "tipo", "valor", "reposto", "makeup_origin_id", "created_at")
    labelled = (
        reqs.join(latest.select("seq", F.lit(True).alias("_latest")), "seq", "left")
        .join(located.select("seq", F.lit(True).alias("_found")), "seq", "left")
        .join(accepted.select("seq", F.lit(True).alias("_won")), "seq", "left")
    )
    label = first_label(
        (F.col("_invalid") | F.col("new_date").isNull(), "invalid"), (F.col("_latest").isNull(), "superseded"),
        (F.col("_found").isNull(), "not_found"), (F.col("_won").isNull(), "conflict"), default="updated")
    return Change(attendance, changed.select(*ATTENDANCE_OUT), accepted.select("id")), outcomes(labelled, label)


def relink(attendance: DataFrame, removed: DataFrame, reopened: DataFrame | None = None) -> DataFrame:
    """Stored rows that change when others are ``removed``: links to these clear, and ``reopened`` make-ups are owed again."""
    gone = removed.select("id").distinct()
    # Few rows carry a link; only these meet the removed ids.
    links = attendance.where(F.col("makeup_origin_id").isNotNull()).join(
        gone.select(F.col("id").alias("makeup_origin_id")), "makeup_origin_id", "left_semi")
    marks = links.select("id", F.lit(True).alias("_unlink"), F.lit(False).alias("_reopen"))
    if reopened is not None:
        marks = marks.unionByName(reopened.distinct().select("id", F.lit(False).alias("_unlink"), F.lit(True).alias("_reopen")))
    marks = marks.join(gone, "id", "left_anti").groupBy("id").agg(F.max("_unlink").alias("_unlink"), F.max("_reopen").alias("_reopen"))
    return settle_frame(attendance.join(marks, "id").withColumns({
        "reposto": F.when(F.col("_reopen"), F.lit(False)).otherwise(F.col("reposto")),
        "makeup_origin_id": F.when(~F.col("_unlink"), F.col("makeup_origin_id"))}).select(*ATTENDANCE_OUT))


@gives_table
def delete_attendance(requests: DataFrame, attendance: DataFrame) -> tuple[Change, DataFrame]:
    """Delete rows by id; a deleted settling presence reopens its make-up, and links to deleted rows clear."""
    reqs = requests.where(F.col("route") == "attendance_delete").select("seq", path_long("path_id2").alias("id"))
    doomed = settle_frame(attendance.join(reqs.select("id"), "id", "left_semi").select("id", "makeup_origin_id"))
    touched = relink(attendance, doomed.select("id"), doomed.where(F.col("makeup_origin_id").isNotNull()).select(
        F.col("makeup_origin_id").alias("id")))
    known = exists_flag(attendance, "id", "_known")
    result = outcomes(reqs.join(known, "id", "left"), F.when(F.col("_known"), "deleted").otherwise("not_found"))
    return Change(attendance, touched, doomed.select("id").unionByName(touched.select("id"))), result


@gives_table
def upsert_drop_ins(requests: DataFrame, patients: DataFrame, attendance: DataFrame,
                    as_of: dt.datetime) -> tuple[Change, DataFrame]:
    """One present drop-in per listed patient; a repeat on the same day updates price and notes.

    Outcomes are per (request, patient): inserted, updated, superseded,
    invalid or not_found. Applying the same batch twice gives the same table.
    """
    reqs = with_faults(requests, ["drop_in"])
    ids = B.string_array(field("patient_ids"))
    notes = field("notes")
    day = B.day_prefix(field("date"))
    typed = reqs.select(
        "seq", day.alias("date"),
        B.exact_decimal(field("valor"), "decimal(10,2)").alias("new_valor"),
        F.when(B.is_null(notes), F.lit(None).cast("string")).otherwise(B.scalar_text(notes)).alias("new_notes"),
        ids.alias("ids"),
        (F.coalesce(F.col("_invalid"), F.lit(False)) | day.isNull() | F.coalesce(F.size(ids) < 1, F.lit(True)))
        .alias("_bad"),
    )
    rejected = typed.where(F.col("_bad")).select(
        "seq", F.lit(None).cast("bigint").alias("patient_id"), F.lit("invalid").alias("outcome"))
    exploded = typed.where(~F.col("_bad")).select(
        "seq", "date", "new_valor", "new_notes", F.posexplode("ids").alias("pos", "item"),
    ).withColumn("patient_id", B.whole_number(F.col("item")))
    # One change per distinct patient of a request: the first listing of the patient.
    per_patient = keep_extreme(exploded, ["seq", "patient_id"], highest=False, order="pos")
    known = exists_flag(patients, "id", "_known").withColumnRenamed("id", "patient_id")
    checked = per_patient.join(known, "patient_id", "left")
    changes = checked.where(F.col("_known").isNotNull())
    winners = keep_extreme(changes, ["patient_id", "date"], highest=True)
    existing = attendance.where(F.col("tipo") == "avulso").groupBy("patient_id", "date").agg(
        F.min("id").alias("_existing_id"))
    targeted = settle_frame(winners.join(existing, ["patient_id", "date"], "left"))
    updated_ids = targeted.where(F.col("_existing_id").isNotNull()).select(
        F.col("_existing_id").alias("id"), "new_valor", "new_notes")
    changed = attendance.join(updated_ids, "id", "inner").select(
        "id", "patient_id", "date", "status", F.col("new_notes").alias("notes"), "tipo",
        F.col("new_valor").alias("valor"), "reposto", "makeup_origin_id", "created_at")
    stride = (exploded.agg(F.max("pos")).first()[0] or 0) + 1
    base = largest_id(attendance)
    new = targeted.where(F.col("_existing_id").isNull()).select(
        (F.lit(base) + F.col("seq") * F.lit(stride) + F.col("pos")).cast("bigint").alias("id"), "patient_id",
        "date", F.lit("present").alias("status"), F.col("new_notes").alias("notes"),
        F.lit("avulso").alias("tipo"), F.col("new_valor").alias("valor"), F.lit(False).alias("reposto"),
        F.lit(None).cast("bigint").alias("makeup_origin_id"), moment(as_of).alias("created_at"))
    rows = changed.select(*ATTENDANCE_OUT).unionByName(new.select(*ATTENDANCE_OUT))
    labelled = checked.join(
        targeted.select("seq", "patient_id", F.col("_existing_id").isNotNull().alias("_update")),
        ["seq", "patient_id"], "left")
    label = first_label(
        (F.col("_known").isNull(), "not_found"), (F.col("_update").isNull(), "superseded"),
        (F.col("_update"), "updated"), default="inserted")
    result = labelled.select("seq", "patient_id", label.alias("outcome")).unionByName(rejected)
    return Change(attendance, rows, updated_ids.select("id")), result


@gives_table
def resolve_makeups(requests: DataFrame, attendance: DataFrame, as_of: dt.datetime) -> tuple[Change, DataFrame]:
    """Settle make-ups: mark the origin settled and link the presence that repays it.

    Claims are rejected when the origin is not a stored make-up, is already
    settled, names a missing existing row, or lost to a lower seq. The target
    is the given existing row, else the patient's regular row that day, else a
    new presence. When claims share a target, the highest seq sets its link.
    """
    reqs = with_faults(requests, ["makeup_settle"]).select(
        "seq", "_invalid",
        B.whole_number(field("makeupId")).alias("origin_id"),
        B.whole_number(field("presentPatientId")).alias("present_patient_id"),
        B.day_prefix(field("presentDate")).alias("present_date"),
        F.when(~B.is_missing(field("existingAttendanceId")), B.whole_number(field("existingAttendanceId")))
        .alias("existing_id"),
        (~B.is_missing(field("existingAttendanceId"))).alias("_gave_existing"),
    )
    origins = attendance.select(F.col("id").alias("origin_id"), F.col("status").alias("_o_status"),
                                F.col("reposto").alias("_o_reposto"))
    rows = exists_flag(attendance, "id", "_existing_found").withColumnRenamed("id", "existing_id")
    checked = reqs.join(origins, "origin_id", "left").join(rows, "existing_id", "left")
    invalid = F.col("_invalid") | (~F.col("_gave_existing") & F.col("present_date").isNull())
    static_ok = (F.col("_o_status") == "makeup") & ~F.coalesce(F.col("_o_reposto"), F.lit(False)) & (
        ~F.col("_gave_existing") | F.col("_existing_found").isNotNull())
    claims = checked.where(~F.coalesce(invalid, F.lit(False)) & F.coalesce(static_ok, F.lit(False)))
    winners = keep_extreme(claims, ["origin_id"], highest=False)
    regular = attendance.where(F.col("tipo") == "regular").groupBy(
        F.col("patient_id").alias("present_patient_id"), F.col("date").alias("present_date")).agg(
        F.min("id").alias("_regular_id"))
    base = largest_id(attendance)
    targeted = winners.join(regular, ["present_patient_id", "present_date"], "left").withColumn(
        "target_id",
        F.when(F.col("_gave_existing"), F.col("existing_id")).otherwise(F.col("_regular_id")))
    # New presences: one per (patient, day) with no target row, id from its highest claim.
    creating = targeted.where(F.col("target_id").isNull()).groupBy("present_patient_id", "present_date").agg(
        F.max("seq").alias("seq"))
    new_ids = creating.select("present_patient_id", "present_date",
                              (F.lit(base) + F.col("seq")).alias("_new_id"))
    resolved = settle_frame(targeted.join(new_ids, ["present_patient_id", "present_date"], "left").withColumn(
        "target_id", F.coalesce("target_id", "_new_id")))
    links = keep_extreme(resolved, ["target_id"], highest=True).select(
        F.col("target_id").alias("id"), F.col("origin_id").alias("_link"))
    settled = resolved.select(F.col("origin_id").alias("id")).distinct().withColumn("_settled", F.lit(True))
    touched = links.join(settled, "id", "full")
    changed_rows = attendance.join(touched, "id").select(
        "id", "patient_id", "date",
        F.when(F.col("_link").isNotNull(), F.lit("present")).otherwise(F.col("status")).alias("status"),
        "notes", "tipo", "valor",
        F.when(F.col("_settled"), F.lit(True)).otherwise(F.col("reposto")).alias("reposto"),
        F.coalesce("_link", "makeup_origin_id").alias("makeup_origin_id"), "created_at")
    created = new_ids.join(links.withColumnRenamed("id", "_new_id"), "_new_id", "inner").select(
        F.col("_new_id").alias("id"), F.col("present_patient_id").alias("patient_id"),
        F.col("present_date").alias("date"), F.lit("present").alias("status"), F.lit(SETTLEMENT_NOTE).alias("notes"),
        F.lit("regular").alias("tipo"), F.lit(None).cast(MONEY).alias("valor"), F.lit(False).alias("reposto"),
        F.col("_link").alias("makeup_origin_id"), moment(as_of).alias("created_at"))
    rows = changed_rows.select(*ATTENDANCE_OUT).unionByName(created.select(*ATTENDANCE_OUT))
    labelled = checked.join(resolved.select("seq", F.lit(True).alias("_won")), "seq", "left")
    label = first_label((invalid, "invalid"), (F.col("_won").isNull(), "rejected"), default="settled")
    return Change(attendance, rows, touched.select("id")), outcomes(labelled, label)
