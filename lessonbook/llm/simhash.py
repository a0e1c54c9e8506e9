"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A BK-tree keeps each value under its parent by their integer distance, so a
search within a radius follows only the edges whose distance can still lead
to a match.

Two fingerprints of 64 bits that differ in at most ``max_bits`` agree on at
least two of ``max_bits + 2`` blocks of bits. Fingerprints therefore meet under
every pair of block values; each such key is a shard with its own tree. A key
with more than ``tree_size`` fingerprints is dealt into several trees, and all
its fingerprints are sent to each of them, so no tree outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.llm.batches import deal_groups, send_small_batches, whole_groups
from lessonbook.llm.graph import connected_components, merge
from lessonbook.sources.sinks import publish

BITS = 64
#: Shingles whose bits are counted at once, to bound memory on very long texts.
COUNTED = 100_000


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The text's 64-bit SimHash as a signed integer; a text without words gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[words_per_shingle - 1:] or ends[-1:]
    hashes = [xxhash.xxh64_intdigest(joined[start:end - 1], 42) for start, end in zip([0, *ends], last)]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), COUNTED):
        eight = np.array(hashes[k:k + COUNTED], np.uint64).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(eight, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def grow_trees(prints: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Children of every node by distance, -1 for none; ``root[i]`` is the root of i's tree.

    All values take one step down together: the first at a free edge becomes
    its node, the others go on from there.
    """
    child = np.full((len(prints), BITS + 1), -1, np.int32)
    here, moving = root.copy(), np.flatnonzero(root != np.arange(len(prints)))
    while moving.size:
        apart = np.bitwise_count(prints[moving] ^ prints[here[moving]])
        free = child[here[moving], apart] < 0
        edge, first = np.unique(here[moving][free] * (BITS + 1) + apart[free], return_index=True)
        child.reshape(-1)[edge] = moving[free][first]
        here[moving] = child[here[moving], apart]
        moving = moving[here[moving] != moving]
    return child


def search_trees(prints: np.ndarray, child: np.ndarray, wanted: np.ndarray, root: np.ndarray,
                 radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``wanted``, node) of every node within ``radius`` of a wanted value in its tree."""
    found = []
    asks, node = np.arange(len(wanted)), root
    while asks.size:
        apart = np.bitwise_count(wanted[asks] ^ prints[node]).astype(np.int64)
        found.append((asks[apart <= radius], node[apart <= radius]))
        steps = []
        for edge in range(-radius, radius + 1):
            near = np.flatnonzero((apart + edge >= 0) & (apart + edge <= BITS))
            below = child[node[near], apart[near] + edge]
            steps.append((asks[near][below >= 0], below[below >= 0]))
        asks, node = (np.concatenate(x) for x in zip(*steps))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (asks, node)


def _links(max_bits: int):
    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, ["mask", "key", "part"]):
            group = rows.groupby(["mask", "key", "part"], sort=False).ngroup().to_numpy()
            rows, group = rows[(size := np.bincount(group)[group]) > 1], group[size > 1]
            prints, inside = np.ascontiguousarray(rows["print"], np.int64), np.flatnonzero(rows["inside"].to_numpy())
            if not inside.size:
                continue
            bits = prints.view(np.uint64)
            nodes = bits[inside]
            names, first = np.unique(group[inside], return_index=True)
            child = grow_trees(nodes, first[np.searchsorted(names, group[inside])])
            sets = np.arange(len(rows))
            at = np.searchsorted(names, group)
            known = np.flatnonzero(names[np.minimum(at, len(names) - 1)] == group)
            for k in range(0, len(known), 2048):
                part = known[k:k + 2048]
                ask, node = search_trees(nodes, child, bits[part], first[at[part]], max_bits)
                merge(sets, part[ask], inside[node])
            moved = sets != np.arange(len(rows))
            yield pd.DataFrame({"a": prints[moved], "b": prints[sets[moved]]})
    return link


def fingerprint_links(prints: DataFrame, max_bits: int = 2, tree_size: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``max_bits``.

    Every shard returns a spanning forest of its links, so a group of n near
    copies costs n links and not their square.
    """
    blocks = max_bits + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("key"))
        for k, m in enumerate(signed)])).alias("at")).select("print", "at.mask", "at.key")
    return deal_groups(keyed, ["mask", "key"], "print", tree_size).mapInPandas(_links(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's id, ``print`` (signed 64 bits) and ``component_id``.

    Rows whose fingerprints lie within ``max_bits`` are linked, and a
    component is all that links reach; it is named by its smallest id. A null
    text counts as empty, and texts without words share the fingerprint 0.
    Repeated rows and ids stay, each with its own row. A null id never names a
    component unless all its ids are null. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    send_small_batches(spark)
    hashed = F.udf(lambda text: fingerprint(text, words_per_shingle), "long", useArrow=True)
    rows = publish(spark, docs.select(F.col(id_column).alias("id"), hashed(text_column).alias("print")),
                   "simhash", "prints")
    kinds = publish(spark, rows.groupBy("print").agg(F.min("id").alias("id")), "simhash", "kinds")
    roots = connected_components(fingerprint_links(kinds, max_bits), "simhash")
    placed = kinds.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "id", F.coalesce("root", "print").alias("root"))
    names = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    named = publish(spark, placed.join(names, "root").select("print", "component_id"), "simhash", "components")
    return rows.join(named, "print").select(F.col("id").alias(id_column), "print", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest doc_id.

    Ties on doc_id, and rows whose doc_id is null, are settled by a hash of
    the whole row; of rows that are equal in every column one stays.
    """
    key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    marked = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("row")).alias("rank"),
                         "text")
    kept = near_duplicate_groups(marked, "rank", "text", words_per_shingle, max_bits)
    kept = kept.select(F.col("component_id.row").alias("_row")).distinct()
    return docs.withColumn("_row", key).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
