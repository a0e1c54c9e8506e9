"""Applying requests in the order in which they arrived, group by group.

Requests that can touch the same stored row belong to one group. Groups are
independent, so Spark spreads them over its tasks; a task reads each group sorted by
arrival and holds only the stored rows that the group's requests can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonbook.operators.changes.common import settle_frame

STORED, KEPT, DELETED = "stored", "kept", "deleted"


class Rows(Protocol):
    """The stored rows of one group, as its requests change them."""

    def put(self, row: dict) -> None:
        """Take in a stored row."""

    def apply(self, request: dict) -> str:
        """Apply one request; returns its outcome."""

    def result(self) -> list[dict]:
        """The changed rows, with ``route`` saying whether they are kept or deleted."""


def connected(links: DataFrame) -> DataFrame:
    """Each ``node`` of the ``links`` (a, b) with ``label``, the smallest node that a chain of links joins it to."""
    both = settle_frame(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label"))
    moved = True
    while moved:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        # A label is a node too: taking its own label as well halves the way along a chain.
        own = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        step = settle_frame(labels.join(near, "node").join(own, "label").select(
            "node", F.least("near", "far", "label").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")))
        labels, moved = step.drop("moved"), not step.where("moved").isEmpty()
    return labels


def apply_in_order(rows: DataFrame, links: DataFrame, kind: type[Rows]) -> DataFrame:
    """Requests with their ``outcome``, and the rows that they changed, in the columns of ``rows``.

    ``rows`` holds requests and stored rows (``route`` 'stored', no ``seq``), each with a ``node``; ``links`` (a, b) tie nodes
    that must share a group. ``kind`` keeps the rows of a group.
    """
    grouped = rows.join(connected(links.dropna()), "node", "left").withColumn("group", F.coalesce("label", "node")).drop("label").withColumn(
        "outcome", F.lit(None).cast("string"))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, schema = None, kind(), None
        for batch in batches:
            done, schema = [], batch.schema
            for row in batch.to_pylist():
                if row["group"] != group:
                    done += held.result()
                    group, held = row["group"], kind()
                if row["route"] == STORED:
                    held.put(row)
                else:
                    done.append({"seq": row["seq"], "route": row["route"], "outcome": held.apply(row)})
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if schema:
            yield pa.RecordBatch.from_pylist(held.result(), schema=schema)

    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in grouped.schema])
    return settle_frame(grouped.repartition("group").sortWithinPartitions("group", "seq", "pos").mapInArrow(replay, nullable))
