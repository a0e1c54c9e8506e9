"""Applying changes to tables that are kept by month: only months with changed rows are written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.operators.changes.common import Change, settle_frame
from lessonbook.sources.monthly import read_months, write_months
from lessonbook.sources.sinks import MONTH


def create_table(rows: DataFrame, path: str, by: str = "date") -> None:
    """Lay out ``rows`` by the month of ``by`` at ``path``; rows without one have a folder of their own."""
    write_months(rows.withColumn(MONTH, F.trunc(by, "month")), path, [], "id")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return read_months(spark, path).drop(MONTH)


def apply_change(spark: SparkSession, path: str, change: Change, by: str = "date") -> set[dt.date | None]:
    """Rewrite the months at ``path`` that ``change`` adds rows to or takes them from; returns these months.

    The changed rows are stored first, so that they are worked out once and no
    longer depend on the table. Running the same change again gives the same table.
    """
    return apply_settled(spark, path, change._replace(rows=settle_frame(change.rows)), by)


def apply_settled(spark: SparkSession, path: str, change: Change, by: str = "date") -> set[dt.date | None]:
    """``apply_change`` for a change whose rows are stored already."""
    rows = change.rows
    gone = rows.select("id")
    if change.replaced is not None:
        gone = settle_frame(gone.unionByName(change.replaced.select("id")).distinct())
    # One row per calendar month, and whether it is the month of a row that goes.
    touched = rows.select(F.trunc(by, "month"), F.lit(False)).union(
        stored_rows(spark, path, gone).select(F.trunc(by, "month"), F.lit(True))).distinct().collect()
    months = {month for month, _ in touched}
    if months:
        replaced = gone if any(goes for _, goes in touched) else None
        after = Change(read_months(spark, path, months).drop(MONTH), rows, replaced).table()
        write_months(after.withColumn(MONTH, F.trunc(by, "month")), path, months, "id")
    return months


def stored_rows(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The rows at ``path`` that have one of ``ids``.

    The scan gets the range of the ids, so it skips files that have none in it:
    all of them when the ids are new.
    """
    first, last = ids.agg(F.min("id"), F.max("id")).first()
    return read_table(spark, path).where(F.col("id").between(first, last)).join(ids, "id", "left_semi")
