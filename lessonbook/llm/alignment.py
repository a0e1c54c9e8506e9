"""Which tokens of one tokenizer stand where those of another stand.

Both tokenizers cut the same bytes, so a text is two rising lists of byte
offsets at which tokens end. Merging the lists shows every overlap. The merge
is cut into pieces of equal work along its diagonals: a binary search on each
diagonal finds how many ends of either list come before it, and every piece can
then be merged on its own, however long a text is. Ends that both lists share
close a group; where a cut falls between two equal ends, the piece behind it
leaves the second of them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.llm.encoders import ByteEncoder, PieceEncoder
from lessonbook.sources.sinks import publish

#: Characters of text that are encoded and merged together.
CHARACTERS = 2_000_000
LINKS = "array<struct<a:int,b:int,times:int>>"


def cut_merge(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of the sorted ``a`` and ``b`` come before each ``work``-th step of their merge, both ends included.

    Of equal values, those of ``a`` come first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = np.zeros(len(low), bool)
        earlier[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(open_ & earlier, middle + 1, low), np.where(open_ & ~earlier, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all overlapping tokens whose ends are ``a[i]`` and ``b[j]``; both lists end alike."""
    cut_a, cut_b = cut_merge(a, b, work)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    for i, i_end, j, j_end in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        ends_a, ends_b = a[i:i_end], b[j:j_end]
        # Every end closes one overlap, with the other list's token that reaches it; shared ends close one together.
        found.append((np.arange(i, i_end), j + np.searchsorted(ends_b, ends_a)))
        beside = np.searchsorted(ends_a, ends_b)
        own = np.ones(len(ends_b), bool)
        inside = beside < len(ends_a)
        own[inside] = ends_a[beside[inside]] != ends_b[inside]
        if i and len(ends_b):
            own[0] &= ends_b[0] != a[i - 1]
        found.append((i + beside[own], np.flatnonzero(own) + j))
    return tuple(map(np.concatenate, zip(*found)))


class Aligner:
    """Both tokenizers and the strings that describe their tokens."""

    def __init__(self, byte_files: tuple[bytes, bytes], piece_file: bytes):
        self.encoders = ByteEncoder(byte_files, special=False), PieceEncoder(piece_file)
        self.words = [encoder.token_bytes() for encoder in self.encoders]
        self.sizes = [np.array([len(w) for w in words], np.int64) for words in self.words]
        # Each id as text: within its group first, then as the last of its side.
        self.names = np.array([f"{k}{sign}" for words, signs in zip(self.words, (",|", ",;"))
                               for sign in signs for k in range(len(words))], object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers; none where either does not give back the text's bytes."""
        if text:
            data = b" " + text.encode()
            ids = self.encoders[0].encode(" " + text), self.encoders[1].encode(text)
            if all(b"".join(map(words.__getitem__, x.tolist())) == data for words, x in zip(self.words, ids)):
                return ids
        return (np.zeros(0, np.uint32),) * 2

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """n_a, n_b, n_groups, groups and links of each text. The texts are merged as if they were one."""
        a_parts, b_parts = zip(*map(self.tokens, texts))
        many_a, many_b = np.array([len(x) for x in a_parts]), np.array([len(x) for x in b_parts])
        a, b = np.concatenate(a_parts).astype(np.int64), np.concatenate(b_parts).astype(np.int64)
        a_end, b_end = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        i, j = overlaps(a_end, b_end)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        shared = a_end[i] == b_end[j]
        last_a[i[shared]] = last_b[j[shared]] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b

        # In the groups' text, a token has those of its own side before it and the other side's up to its group.
        ahead_b, ahead_a = np.append(0, np.flatnonzero(last_b) + 1), np.append(0, np.flatnonzero(last_a) + 1)
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + ahead_b[group_a]] = a + last_a * len(self.sizes[0])
        order[np.arange(len(b)) + ahead_a[group_b + 1]] = b + last_b * len(self.sizes[1]) + 2 * len(self.sizes[0])
        named = self.names[order].tolist()
        edges = np.append(0, np.cumsum(many_a + many_b))
        groups = ["".join(named[x:y])[:-1] for x, y in zip(edges, edges[1:])]

        whose = np.repeat(np.arange(len(texts)), many_a)
        pairs, times = np.unique((whose[i] << 40) | (a[i] << 20) | b[j], return_counts=True)
        starts = np.searchsorted(pairs, np.arange(len(texts) + 1) << 40).astype(np.int32)
        links = pa.StructArray.from_arrays(
            [pa.array((pairs >> 20 & 0xFFFFF).astype(np.int32)), pa.array((pairs & 0xFFFFF).astype(np.int32)),
             pa.array(times.astype(np.int32))], ["a", "b", "times"])
        return {"n_a": pa.array(many_a), "n_b": pa.array(many_b),
                "n_groups": pa.array(np.bincount(whose[last_a], minlength=len(texts))),
                "groups": pa.array(groups, pa.string()), "links": pa.ListArray.from_arrays(pa.array(starts), links)}


def align_tokens(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of byte_bpe_50k (a) and piece_bpe_32k (b) lie on each document's text.

    Returns doc_id, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``groups`` and ``links``. Groups are the shortest stretches that both
    tokenizers cut out: ``a1,a2|b1;a3|b2,b3``. Links are the pairs of ids whose
    tokens overlap, with how often they do. Both see the text with a space in
    front. A null or empty text, or one whose tokens do not give back its bytes,
    has no tokens. Repeated rows stay; other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((ByteEncoder.files(tokenizers), PieceEncoder.files(tokenizers)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            start = 0
            while start < len(texts):
                end, room = start, CHARACTERS
                while end < len(texts) and (end == start or len(texts[end] or "") <= room):
                    room -= len(texts[end] or "")
                    end += 1
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(start, end - start),
                                                  **aligner.align(texts[start:end])})
                start = end

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        align, f"doc_id long, n_a long, n_b long, n_groups long, groups string, links {LINKS}")


def weigh_links(aligned: DataFrame, most: int = 1 << 18) -> DataFrame:
    """``aligned`` with sums over each row's links, in place of the links.

    A pair's count is the number of rows that hold it. ``n_links`` are all links
    of a row, ``n_best`` those whose count is the highest of any pair with their
    ``a``, and ``count_sum`` adds up the counts. Rows without links have zeros.

    Fewer than ``most`` pairs can each hold more than that part of all entries.
    Only these, which would be hot keys, are broadcast; the others are joined.
    """
    spark = aligned.sparkSession
    stored = publish(spark, aligned.withColumn("_row", F.monotonically_increasing_id()), "alignment", "documents")
    held = stored.select("_row", F.inline("links"))
    counts = publish(spark, held.groupBy("a", "b").agg(F.count("*").alias("count")), "alignment", "counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # a row per id of the vocabulary
    known = counts.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * most > total

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    frequent = F.broadcast(known.where(often))
    parts = sums(held.join(frequent, ["a", "b"])).unionByName(
        sums(held.join(frequent, ["a", "b"], "left_anti").join(known.where(~often), ["a", "b"])))
    totals = ["n_links", "n_best", "count_sum"]
    weighed = parts.groupBy("_row").agg(*[F.sum(c).alias(c) for c in totals])
    return stored.drop("links").join(weighed, "_row", "left").drop("_row").fillna(0, totals)
