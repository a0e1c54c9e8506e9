"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it, in
order. Vectors that are nearly equal see nearly the same pivots first, so the
index lists, under every two pivots, the vectors that have both among their
nearest. Two vectors that share at least two pivots meet in such a list; there
their cosine is checked. A pair that shares more is counted only in the list
of its two lowest shared pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.llm.batches import deal_groups, whole_groups
from lessonbook.llm.graph import connected_components, merge
from lessonbook.llm.vectors import comparable
from lessonbook.sources.sinks import publish


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spread_points(x: np.ndarray, most: int, apart: float = 0.7) -> np.ndarray:
    """The first ``most`` rows of ``x`` whose cosines with each other stay below ``apart``.

    A large group of near copies thus gives one pivot; many would differ in
    order by chance and part the group.
    """
    chosen = x[:1]
    for row in x[1:]:
        if len(chosen) == most:
            break
        if (chosen @ row).max() < apart:
            chosen = np.vstack([chosen, row])
    return chosen


def nearest_pivots(x: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the ``nearest`` pivots of each row of ``x``, nearest first."""
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :nearest]


def _first_shared(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two lowest pivots that each pair of sorted lists shares; there are at least two."""
    shared = (one[:, :, None] == other[:, None, :]).any(axis=2)
    rows, low = np.arange(len(one)), shared.argmax(axis=1)
    shared[rows, low] = False
    return one[rows, low], one[rows, shared.argmax(axis=1)]


def _compare(least: float):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, ["low", "high", "part"], 20_000):
            found = []
            for (low, high, _), group in rows.groupby(["low", "high", "part"], sort=False):
                if len(group) < 2:
                    continue
                x, near = _unit(group["vector"]), np.stack(group["pivots"].to_numpy())
                label, node, copies = (group[c].to_numpy() for c in ("label", "node", "copies"))
                inside = np.flatnonzero(group["inside"].to_numpy())
                links, sets = np.zeros(len(group), np.int64), np.arange(len(group))
                for k in range(0, len(group), 512):
                    a, b = np.nonzero(x[k:k + 512] @ x[inside].T >= least)
                    a, b = a + k, inside[b]
                    a, b = (v[(a != b) & (label[a] == label[b])] for v in (a, b))
                    one, two = _first_shared(near[a], near[b])
                    a, b = (v[(one == low) & (two == high)] for v in (a, b))
                    np.add.at(links, a, copies[b])
                    merge(sets, a, b)
                some = (links > 0) | (sets != np.arange(len(group)))
                found.append(pd.DataFrame({"a": node[some], "b": node[sets[some]], "links": links[some]}))
            if found:
                yield pd.concat(found)
    return compare


def near_duplicate_vectors(rows: DataFrame, dimensions: int = 64, least: float = 0.98, pivots: int = 256,
                           nearest: int = 6, list_size: int = 5_000) -> DataFrame:
    """Every row of vec_id, embedding and label with ``n_links``, ``component_id`` and ``kept``.

    Rows of the same label are linked from a cosine of ``least`` on. Vectors that
    are null, zero, not finite or of other ``dimensions``, and rows without a
    label, link with nothing. Equal vectors are compared once and counted as
    often as they occur. ``n_links`` counts other rows; ``component_id`` is the
    smallest vec_id that links reach, and ``kept`` marks it. Repeated rows each
    count as a vector.

    The pivots are chosen from a sample by hash of eight vectors for each. Lists longer than
    ``list_size`` are dealt into parts.
    """
    spark = rows.sparkSession
    usable = comparable("embedding", dimensions) & F.col("label").isNotNull()
    kinds = rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    kinds = publish(spark, kinds.withColumn("node", F.monotonically_increasing_id()), "pivots", "kinds")
    sample = kinds.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(8 * pivots).toPandas()
    points = spread_points(_unit(sample["embedding"]), pivots) if len(sample) else np.zeros((1, dimensions))
    few = min(nearest, len(points))

    @F.pandas_udf("array<int>")
    def describe(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.sort(nearest_pivots(_unit(vectors), points, few), axis=1).astype(np.int32)))

    pairs = list(combinations(range(few), 2)) if few > 1 else []
    described = kinds.select("node", "label", "copies", F.col("embedding").alias("vector"),
                             describe("embedding").alias("pivots"))
    if not pairs:  # a single distinct vector
        described, pairs = described.withColumn("pivots", F.array(F.lit(0), F.lit(1))), [(0, 1)]
    listed = described.withColumn("at", F.explode(F.array(*[
        F.struct(F.col("pivots")[a].alias("low"), F.col("pivots")[b].alias("high")) for a, b in pairs]))).select(
            "at.low", "at.high", "node", "label", "copies", "vector", "pivots")
    found = publish(spark, deal_groups(listed, ["low", "high"], "node", list_size).mapInPandas(
        _compare(least), "a long, b long, links long"), "pivots", "links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"), "pivots")
    known = kinds.join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    known = publish(spark, known.join(names, "root").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_vector"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "pivots", "components")
    placed = rows.where(usable).join(known, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_vector")))
    alone = rows.where(~usable).withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    result = placed.select("vec_id", "n_links", "component_id").unionByName(
        alone.select("vec_id", "n_links", "component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
