"""Progress-note inserts, edits, legacy patches and deletions in batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.operators.changes.common import (
    Change, exists_flag, field, first_label, gives_table, keep_extreme, largest_id, moment, outcomes,
)
from lessonbook.operators.validation import evolution_violations
from lessonbook.sources.requests import path_long
from lessonbook.sources.schemas import EXERCISES

UNKNOWN_AUTHOR = "Desconhecido"
EVOLUTION_COLUMNS = ["id", "patient_id", "date", "eva", "exercises", "notes", "author", "created_at", "updated_at"]


def wall_time(v: Column) -> Column:
    """A date or date-time field read as local wall time, whatever offset it names; a bare date is midnight; a number is epoch ms."""
    t = B.text(v)
    parsed = B.try_cast(t, "timestamp_ntz")
    millis = F.when(B.is_json_number(v), F.timestamp_millis(B.number(v).cast("bigint")).cast("timestamp_ntz"))
    return F.coalesce(parsed, millis)


def _exercises_or_empty(v: Column) -> Column:
    return F.coalesce(B.string_list_map(v), F.create_map().cast(EXERCISES))


def _flagged(requests: DataFrame, route: str) -> DataFrame:
    kind = requests.where(F.col("route") == route)
    bad = evolution_violations(kind).select("seq").distinct().withColumn("_invalid", F.lit(True))
    return kind.join(bad, "seq", "left")


@gives_table
def insert_evolutions(requests: DataFrame, patients: DataFrame, users: DataFrame, evolutions: DataFrame,
                      as_of: dt.datetime) -> tuple[Change, DataFrame]:
    """Append valid notes for known patients, authored by the calling user's current name."""
    stamp = moment(as_of)
    reqs = _flagged(requests, "evolution_create").select(
        "seq", "_invalid", "user_id", path_long("path_id1").alias("patient_id"),
        F.when(B.is_null(field("date")), stamp).otherwise(wall_time(field("date"))).alias("date"),
        B.whole_number(field("eva")).cast("int").alias("eva"),
        _exercises_or_empty(field("exercises")).alias("exercises"),
        B.text(field("notes")).alias("notes"))
    known = exists_flag(patients, "id", "_known").withColumnRenamed("id", "patient_id")
    names = users.groupBy(F.col("id").alias("user_id")).agg(F.min("nome").alias("_author"))
    checked = reqs.join(known, "patient_id", "left")
    accepted = checked.where(F.coalesce(~F.col("_invalid"), F.lit(True)) & F.col("_known").isNotNull())
    base = largest_id(evolutions)
    new = accepted.join(names, "user_id", "left").select(
        (F.lit(base) + F.col("seq")).alias("id"), "patient_id", "date", "eva", "exercises", "notes",
        F.coalesce("_author", F.lit(UNKNOWN_AUTHOR)).alias("author"), stamp.alias("created_at"),
        stamp.alias("updated_at"))
    label = first_label((F.col("_invalid"), "invalid"), (F.col("_known").isNull(), "not_found"), default="inserted")
    return Change(evolutions, new.select(*EVOLUTION_COLUMNS)), outcomes(checked, label)


@gives_table
def update_evolutions(requests: DataFrame, evolutions: DataFrame, as_of: dt.datetime) -> tuple[Change, DataFrame]:
    """Replace date, pain score, exercises and notes from the latest valid edit per note."""
    reqs = _flagged(requests, "evolution_update").select(
        "seq", "_invalid", path_long("path_id2").alias("id"),
        wall_time(field("date")).alias("new_date"),
        B.whole_number(field("eva")).cast("int").alias("new_eva"),
        _exercises_or_empty(field("exercises")).alias("new_exercises"),
        B.text(field("notes")).alias("new_notes"))
    valid = reqs.where(F.coalesce(~F.col("_invalid"), F.lit(True)))
    latest = keep_extreme(valid, ["id"], highest=True)
    changed = evolutions.join(latest, "id", "inner").select(
        "id", "patient_id", F.col("new_date").alias("date"), F.col("new_eva").alias("eva"),
        F.col("new_exercises").alias("exercises"), F.col("new_notes").alias("notes"), "author", "created_at",
        moment(as_of).alias("updated_at"))
    known = exists_flag(evolutions, "id", "_known")
    labelled = reqs.join(known, "id", "left").join(latest.select("seq", F.lit(True).alias("_won")), "seq", "left")
    label = first_label((F.col("_invalid"), "invalid"), (F.col("_known").isNull(), "not_found"),
                        (F.col("_won").isNull(), "superseded"), default="updated")
    return Change(evolutions, changed.select(*EVOLUTION_COLUMNS), latest.select("id")), outcomes(labelled, label)


def patch_evolutions_legacy(requests: DataFrame, evolutions: DataFrame, as_of: dt.datetime) -> Change:
    """The old store's patch mode: fields present and not null replace, field by field, latest seq last.

    Blank notes never replace. Notes without a stored row are ignored.
    """
    reqs = requests.where((F.col("route") == "evolution_update") & F.col("is_object")).select(
        "seq", path_long("path_id2").alias("id"),
        wall_time(field("date")).alias("p_date"),
        B.whole_number(field("eva")).cast("int").alias("p_eva"),
        F.when(B.is_object(field("exercises")), B.string_list_map(field("exercises"))).alias("p_exercises"),
        F.when(~F.coalesce(B.text(field("notes")).rlike(r"^\s*\z"), F.lit(True)), B.text(field("notes")))
        .alias("p_notes"))

    def latest(col: str) -> Column:
        return F.max_by(col, F.when(F.col(col).isNotNull(), F.col("seq"))).alias(col)

    merged = reqs.groupBy("id").agg(latest("p_date"), latest("p_eva"), latest("p_exercises"), latest("p_notes"))
    merged = merged.where(F.col("p_date").isNotNull() | F.col("p_eva").isNotNull()
                          | F.col("p_exercises").isNotNull() | F.col("p_notes").isNotNull())
    changed = evolutions.join(merged, "id", "inner").select(
        "id", "patient_id", F.coalesce("p_date", "date").alias("date"), F.coalesce("p_eva", "eva").alias("eva"),
        F.coalesce("p_exercises", "exercises").alias("exercises"), F.coalesce("p_notes", "notes").alias("notes"),
        "author", "created_at", moment(as_of).alias("updated_at"))
    return Change(evolutions, changed.select(*EVOLUTION_COLUMNS), merged.select("id"))


@gives_table
def delete_evolutions(requests: DataFrame, evolutions: DataFrame) -> tuple[Change, DataFrame]:
    """Remove every note named by a delete request; unknown ids change nothing."""
    reqs = requests.where(F.col("route") == "evolution_delete").select("seq", path_long("path_id2").alias("id"))
    known = exists_flag(evolutions, "id", "_known")
    result = outcomes(reqs.join(known, "id", "left"), F.when(F.col("_known"), "deleted").otherwise("not_found"))
    return Change(evolutions, evolutions.select(*EVOLUTION_COLUMNS).limit(0), reqs.select("id")), result
