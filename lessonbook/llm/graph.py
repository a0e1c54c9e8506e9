"""Connected components: inside one task with numpy, and over a whole table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.sources.sinks import publish


def merge(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of ``left[i]`` and ``right[i]`` for every i; ``parent[x]`` is x's set afterwards."""
    while True:
        left, right = parent[left], parent[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """One row (node, root) per node named in ``links`` (columns a and b, long).

    Nodes with the same root are connected. Each pass moves every node to the
    neighbour with the smallest hash under that pass's seed, then keeps only
    links between different places. Random order shrinks chains and stars
    alike, so the passes grow with the logarithm of the nodes. A pass reads
    and writes whole tables in the shared folder; the hub of a star costs one
    partial minimum per task.
    """
    spark = links.sparkSession

    def between(a, b):
        return links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a <> b").distinct()

    links = publish(spark, between(F.col("a"), F.col("b")), job, "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        def place(column):
            return F.struct(F.xxhash64(F.col(column), F.lit(len(moves))).alias("order"), F.col(column).alias("node"))

        around = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = around.groupBy("a").agg(F.min(place("b")).alias("best")).select(
            F.col("a").alias("node"), F.least(place("a"), F.col("best"))["node"].alias("root"))
        moves.append(move := publish(spark, move, job, "moves"))
        links = links.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
        links = publish(spark, between(F.col("to_a"), F.col("to_b")), job, "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[0]
    for move in moves[1:]:
        found = found.join(move.toDF("root", "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    return found
