"""Merging the presences that the check-in stream records into attendance kept by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lessonbook.operators.changes.common import Change, largest_id
from lessonbook.operators.changes.stored import apply_change
from lessonbook.sources.tables import StudioTables
from lessonbook.streaming import checkin_stream as cs


def start_compaction(spark: SparkSession, location: str, folders: cs.StreamFolders, store: str,
                     available_now: bool = True, last_id: int | None = None) -> StreamingQuery:
    """Follow the outcomes and merge each micro-batch's presences into the table at ``store``.

    Only months with new presences are rewritten, into a number of files that
    does not depend on the number of micro-batches. A presence replaces a row of
    its own id, so a micro-batch that is repeated after a fault changes nothing.
    ``last_id`` is the largest id of the stored attendance, looked up if not given.
    """
    attendance = StudioTables(spark, location).attendance
    newest = largest_id(attendance) if last_id is None else last_id

    def merge(batch: DataFrame, _: int) -> None:
        apply_change(batch.sparkSession, store, Change(attendance, cs.new_presences(batch, newest)))

    return cs.follow(folders, "compaction", cs.outcome_stream(spark, folders), available_now, merge)
