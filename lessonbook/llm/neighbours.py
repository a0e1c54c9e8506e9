"""Nearest neighbours by multiprobe hashing with p-stable projections.

Each table projects a vector on ``hashes`` random normal directions and cuts
every projection into cells of one width; the cells together name a bucket. A
query looks into its own bucket and into those next to it, in the order in
which they are likely to hold its neighbours: the nearer the query lies to the
borders that must be crossed, the sooner. The candidates of all tables are
ranked by their exact distance. A query that meets fewer than it asks for, as
one far from all others may, is compared with every row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonbook.llm.batches import deal_groups, whole_groups
from lessonbook.llm.vectors import comparable
from lessonbook.sources.sinks import publish


class Tables(NamedTuple):
    """Random directions (table, hash, dimension), shifts and bucket-name factors (table, hash)."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray


def make_tables(dimensions: int, tables: int, hashes: int) -> Tables:
    random = np.random.default_rng(5)
    return Tables(random.normal(size=(tables, hashes, dimensions)), random.uniform(size=(tables, hashes)),
                  random.integers(1, 2 ** 62, (tables, hashes)) * 2 + 1)


def likely_steps(place: np.ndarray, probes: int) -> np.ndarray:
    """Up to ``probes`` steps (-1, 0 or 1 per hash) in order of estimated success, none first.

    ``place`` is the query's place in its cell, 0 to 1 per hash. A step costs the
    squared distance to the border it crosses.
    """
    hashes = len(place)
    costs = np.concatenate([place ** 2, (1 - place) ** 2])
    order = np.argsort(costs, kind="stable")
    # Plain lists: the loop takes single numbers, which are slow to get from arrays.
    costs, crossed, ways = costs[order].tolist(), (order % hashes).tolist(), np.where(order < hashes, -1, 1).tolist()
    steps, waiting = [[0] * hashes], [(costs[0], (0,))]
    while waiting and len(steps) < probes:
        cost, chosen = heapq.heappop(waiting)
        if len({crossed[c] for c in chosen}) == len(chosen):
            steps.append(step := [0] * hashes)
            for c in chosen:
                step[crossed[c]] = ways[c]
        last = chosen[-1]
        if last + 1 < 2 * hashes:
            heapq.heappush(waiting, (cost + costs[last + 1], (*chosen, last + 1)))
            heapq.heappush(waiting, (cost - costs[last] + costs[last + 1], (*chosen[:-1], last + 1)))
    return np.array(steps, np.int64)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, dimensions: int = 64, tables: int = 6,
                       hashes: int = 10, width: float = 3.0, probes: int = 100, bucket_size: int = 10_000,
                       block: int = 1000) -> DataFrame:
    """The ``k`` nearest found of ``rows`` for each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id. A row with the query's own
    id is no candidate. Vectors that are null, zero, not finite or of other
    ``dimensions``, and null ids, take no part. A repeated vec_id is one
    candidate, at its nearest vector.

    ``width`` is the size of a cell in typical vector lengths (root mean square).
    Of equal vectors only the k + 1 smallest ids can be among the nearest, so
    the index holds no more of them; buckets of over ``bucket_size`` rows are
    dealt into parts that every query of the bucket visits. Queries left with
    fewer than ``k`` are compared with all rows, ``block`` of them at a time.
    """
    known = make_tables(dimensions, tables, hashes)

    def usable(frame: DataFrame) -> DataFrame:
        good = comparable("embedding", dimensions) & F.col("vec_id").isNotNull()
        return frame.where(good).select("vec_id", F.col("embedding").alias("vector"))

    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    cell = width * (usable(rows).agg(F.sqrt(F.avg(squares))).first()[0] or 1.0)

    def cells(frame: pd.DataFrame) -> np.ndarray:
        x = np.stack(frame["vector"].to_numpy()).astype(np.float64)
        return np.einsum("nd,thd->nth", x, known.directions) / cell + known.shifts

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in filter(len, frames):
            names = (np.floor(cells(frame)).astype(np.int64) * known.factors).sum(axis=2)
            for table in range(tables):
                yield frame.assign(bucket=names[:, table], table=table, asks=False)

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in filter(len, frames):
            for row, place in enumerate(cells(frame)):
                home = np.floor(place)
                steps = [likely_steps(inside, probes) for inside in place - home]
                names = [((corner + step) * factor).sum(axis=1) for corner, step, factor in zip(home.astype(np.int64), steps, known.factors)]
                sizes = [len(some) for some in names]
                yield frame.iloc[[row] * sum(sizes)].assign(
                    bucket=np.concatenate(names), table=np.repeat(np.arange(tables), sizes), asks=True)

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames, ["table", "bucket", "part"]):
            found = []
            for _, bucket in group.groupby(["table", "bucket", "part"], sort=False):
                asks = bucket["asks"].to_numpy()
                if asks.all() or not asks.any():
                    continue
                x = np.stack(bucket["vector"].to_numpy()).astype(np.float64)
                ids = bucket["vec_id"].to_numpy()
                held, names = x[~asks], ids[~asks]
                for query, y in zip(ids[asks], x[asks]):
                    apart = np.sqrt(((held - y) ** 2).sum(axis=1))
                    apart[names == query] = np.inf
                    near, many = np.zeros(0, np.int64), k
                    while len(near) < k and many < 4 * len(apart):
                        last = np.partition(apart, many - 1)[many - 1] if len(apart) > many else np.inf
                        near = np.flatnonzero((apart <= last) & (apart < np.inf))
                        near = near[np.lexsort((names[near], apart[near]))]
                        # An id counts once, at its nearest vector; where that leaves too few, look further.
                        near = near[np.sort(np.unique(names[near], return_index=True)[1])[:k]]
                        many *= 4
                    found.append((np.full(len(near), query), names[near], apart[near]))
            if found:
                # One frame for all: a frame for each query and bucket takes longer than its distances.
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    entry = "vec_id long, vector array<float>, bucket long, table int, asks boolean"
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    held = usable(rows).distinct().withColumn("_copy", copies).where(F.col("_copy") <= k + 1).drop("_copy")
    entries = held.mapInPandas(index, entry).unionAll(usable(queries).mapInPandas(probe, entry))

    def nearest(asked: DataFrame) -> DataFrame:
        dealt = deal_groups(asked, ["table", "bucket"], "vec_id", bucket_size, F.col("asks"))
        found = dealt.mapInPandas(rank, "query_id long, vec_id long, score double")
        best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return best.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    first = publish(rows.sparkSession, nearest(entries), "neighbours", "probed")
    served = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = usable(queries).join(served, "vec_id", "left_anti")
    blocks = -(-short.count() // block)
    if not blocks:
        return first
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")
    whole = [frame.select("vec_id", "vector", bucket.alias("bucket"), F.lit(0).alias("table"), F.lit(asks).alias("asks"))
             for frame, bucket, asks in ((held, every, False), (short, own, True))]
    return first.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(
        nearest(whole[0].unionByName(whole[1])))
