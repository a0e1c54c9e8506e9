"""Staff registrations, edits and instructor deletions in batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.functions import body as B
from lessonbook.operators.changes.common import (
    exists_flag, field, first_label, keep_extreme, largest_id, moment, outcomes, replace_rows,
)
from lessonbook.operators.scope import INSTRUCTOR, MANAGER
from lessonbook.operators.validation import user_violations
from lessonbook.sources.requests import path_long

USER_COLUMNS = ["id", "nome", "email", "role", "created_at", "updated_at"]
CREATE_ROUTES = ["register", "instructor_create", "staff_create"]
UPDATE_ROUTES = ["staff_update", "instructor_update"]


def _flagged(requests: DataFrame, users: DataFrame, routes: list[str]) -> DataFrame:
    kind = requests.where(F.col("route").isin(*routes))
    bad = user_violations(kind).select("seq").distinct().withColumn("_invalid", F.lit(True))
    callers = users.groupBy(F.col("id").alias("user_id")).agg(F.min("role").alias("_caller_role"))
    return kind.join(bad, "seq", "left").join(callers, "user_id", "left")


def insert_users(requests: DataFrame, users: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Register staff. Registration and instructor creation need a manager, staff creation a known
    caller; the staff forms always create instructors. An email already stored, or taken by a lower seq, conflicts."""
    reqs = _flagged(requests, users, CREATE_ROUTES).select(
        "seq", "route", "_invalid", "_caller_role",
        B.scalar_text(field("nome")).alias("nome"), B.scalar_text(field("email")).alias("email"),
        F.when(F.col("route") == "register", B.text(field("role"))).otherwise(F.lit(INSTRUCTOR)).alias("role"))
    forbidden = (F.col("route").isin("register", "instructor_create") & ~F.coalesce(F.col("_caller_role") == MANAGER, F.lit(False))) \
        | ((F.col("route") == "staff_create") & F.col("_caller_role").isNull())
    taken = exists_flag(users, "email", "_taken")
    checked = reqs.withColumn("_forbidden", forbidden).join(taken, "email", "left")
    fine = ~F.col("_forbidden") & F.coalesce(~F.col("_invalid"), F.lit(True)) & F.col("_taken").isNull()
    winners = keep_extreme(checked.where(fine), ["email"], highest=False)
    stamp = moment(as_of)
    base = largest_id(users)
    new = winners.select((F.lit(base) + F.col("seq")).alias("id"), "nome", "email", "role",
                         stamp.alias("created_at"), stamp.alias("updated_at"))
    table = users.select(*USER_COLUMNS).unionByName(new.select(*USER_COLUMNS))
    labelled = checked.join(winners.select("seq", F.lit(True).alias("_won")), "seq", "left")
    label = first_label((F.col("_forbidden"), "forbidden"), (F.col("_invalid"), "invalid"),
                        (F.col("_won").isNull(), "conflict"), default="inserted")
    return table, outcomes(labelled, label)


def update_users(requests: DataFrame, users: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply the latest valid name and email edit per user; the role is kept.

    An email held by another stored user, or moved to by a lower-seq accepted
    edit of a different user, conflicts.
    """
    reqs = _flagged(requests, users, UPDATE_ROUTES).select(
        "seq", "_invalid", path_long("path_id1").alias("id"),
        B.scalar_text(field("nome")).alias("new_nome"), B.scalar_text(field("email")).alias("new_email"))
    valid = reqs.where(F.coalesce(~F.col("_invalid"), F.lit(True)))
    latest = keep_extreme(valid, ["id"], highest=True)
    known = exists_flag(users, "id", "_known")
    holders = users.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("new_email")).agg(
        F.min("id").alias("_holder"), F.max("id").alias("_holder_max"), F.count(F.lit(1)).alias("_holders"))
    located = latest.join(known, "id", "inner").join(holders, "new_email", "left")
    held_by_other = F.col("_holders").isNotNull() & ~(
        (F.col("_holders") == 1) & (F.col("_holder") == F.col("id")))
    free = located.where(~held_by_other)
    accepted = keep_extreme(free, ["new_email"], highest=False)
    changed = users.join(accepted, "id", "inner").select(
        "id", F.col("new_nome").alias("nome"), F.col("new_email").alias("email"), "role", "created_at",
        moment(as_of).alias("updated_at"))
    table = replace_rows(users.select(*USER_COLUMNS), changed)
    labelled = (
        reqs.join(latest.select("seq", F.lit(True).alias("_latest")), "seq", "left")
        .join(known, "id", "left")
        .join(accepted.select("seq", F.lit(True).alias("_won")), "seq", "left")
    )
    label = first_label((F.col("_invalid"), "invalid"), (F.col("_latest").isNull(), "superseded"),
                        (F.col("_known").isNull(), "not_found"), (F.col("_won").isNull(), "conflict"),
                        default="updated")
    return table, outcomes(labelled, label)


def delete_users(requests: DataFrame, users: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Managers delete instructors who have no patients, active or not."""
    reqs = requests.where(F.col("route") == "instructor_delete").select(
        "seq", "user_id", path_long("path_id1").alias("id"))
    callers = users.groupBy(F.col("id").alias("user_id")).agg(F.min("role").alias("_caller_role"))
    busy = exists_flag(patients, "profissional_id", "_busy").withColumnRenamed("profissional_id", "id")
    known = exists_flag(users, "id", "_known")
    checked = reqs.join(callers, "user_id", "left").join(known, "id", "left").join(busy, "id", "left")
    label = first_label(
        (~F.coalesce(F.col("_caller_role") == MANAGER, F.lit(False)), "forbidden"),
        (F.col("_known").isNull(), "not_found"), (F.col("_busy").isNotNull(), "has_patients"), default="deleted")
    result = outcomes(checked, label)
    deleted = result.where(F.col("outcome") == "deleted").join(reqs, "seq").select("id").distinct()
    return users.join(deleted, "id", "left_anti").select(*USER_COLUMNS), result
