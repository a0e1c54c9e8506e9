"""Packing documents into sequences of a fixed number of tokens.

Only the number of pieces of each length matters for a good packing, and there
are at most ``capacity`` lengths. So the bins are planned from that short
table, and every piece then finds its place from its length and its number
among the pieces of that length. Planning costs the same for any corpus.

Large-item matching: no bin holds three pieces above a third of its capacity,
so these are matched in pairs, the longest with the longest that still fits.
Smaller pieces follow from the longest on, each into the tightest gap.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonbook.llm.batches import send_small_batches
from lessonbook.llm.encoders import ByteEncoder
from lessonbook.sources.sinks import publish


def token_pieces(docs: DataFrame, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Each document's tokens and the closing id 0, cut where they exceed ``capacity``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit,
    as a file of tokens holds them). All pieces of a cut document but the first
    are full. ``tokenizers`` is the folder with the files of byte_bpe_50k; it
    defaults to TOKENIZER_DIR. A null or empty text gives the closing id alone.
    """
    send_small_batches(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast(ByteEncoder.files(tokenizers))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(files.value, special=True)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encoder.encode(text or ""), 0).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity \
                    else [0, len(ids)]
                rows += [(doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as (length, first, each, bin, offset).

    From number ``first`` on, pieces of that length go ``each`` to a bin, side
    by side from ``offset``, into ``bin`` and those after it.
    """
    left, used = Counter({n: c for n, c in counts.items() if c}), Counter()
    places: list[tuple[int, int, int, int, int]] = []
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first bin, bins)
    free: list[int] = []
    bins = 0

    def put(length: int, each: int, first: int, many: int, offset: int) -> None:
        places.append((length, used[length], each, first, offset))
        used[length] += each * many
        left[length] -= each * many

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                insort(free, gap)
            gaps[gap].append((first, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large.pop()
        while left[length]:
            large = [n for n in large if left[n]]
            if 2 * length <= capacity and left[length] > 1:
                partner, many = length, left[length] // 2
                put(length, 2, bins, many, 0)
            elif k := bisect_right(large, capacity - length):
                partner = large[k - 1]
                many = min(left[length], left[partner])
                put(length, 1, bins, many, 0)
                put(partner, 1, bins, many, length)
            else:
                partner, many = 0, left[length]
                put(length, 1, bins, many, 0)
            leave(capacity - length - partner, bins, many)
            bins += many
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(free, length)
            if k < len(free):
                gap = free[k]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    free.pop(k)
            else:
                gap, first = capacity, bins
                many = -(-left[length] // (capacity // length))
                bins += many
            each = min(gap // length, left[length])
            filled = min(many, left[length] // each)
            put(length, each, first, filled, capacity - gap)
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, many - filled)
    return places


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` of each, from its ``length``.

    Sequences have no gaps and hold at most ``capacity`` tokens. Other columns
    pass through; they are stored once in the shared folder. Equal and repeated
    rows are pieces of their own. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    stored = publish(spark, pieces.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()), "packing", "pieces")
    sizes = publish(spark, stored.groupBy("length", "_part").agg(F.count("*").alias("many")), "packing", "sizes")
    counts = {r["length"]: r["many"] for r in sizes.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    places = np.array(sorted(plan_bins(counts, capacity)) or np.zeros((0, 5)), np.int64)
    plan = spark.sparkContext.broadcast(places)

    def place(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        length, first, each, start, offset = plan.value.T
        for size, number in frames:
            size, number = size.to_numpy(), number.to_numpy()
            k = np.searchsorted(length << 44 | first, size << 44 | number, side="right") - 1
            ahead, beside = np.divmod(number - first[k], each[k])
            yield pd.DataFrame({"sequence_id": start[k] + ahead, "offset": offset[k] + beside * size})

    numbered = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))
    before = F.sum("many").over(Window.partitionBy("length").orderBy("_part")) - F.col("many")
    known = stored.withColumn("_number", numbered - 1).join(
        sizes.select("length", "_part", before.alias("_before")), ["length", "_part"])
    at = F.pandas_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("_before") + F.col("_number"))
    return known.withColumn("_at", at).select(
        *[F.col(f"`{c}`") for c in pieces.columns], "_at.sequence_id", "_at.offset")
