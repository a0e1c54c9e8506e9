"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is filed under its anchor: of the shorter
strings in it, the one with the smallest hash. Equal strings have equal
anchors, so they meet there. The strings next to each other in a document that
share an anchor form one segment of text. Segments that occur twice are
repeated as a whole. Only anchors with several different segments need a closer
look, at the texts themselves.

That look is the threshold-bounded interval expansion. The segments' suffixes
are sorted, which gives their Burrows-Wheeler transform. From the interval of
all suffixes, every interval is extended backwards by each byte before it,
breadth first, and each border that appears gets the length of the common
prefix across it. Lengths come in increasing order, so the work stops at
``length``: suffixes that still have no border between them share more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonbook.llm.batches import whole_groups
from lessonbook.sources.sinks import publish

#: Bytes hashed at once; positions in such a piece fit the low bits of a hash.
PIECE, PLACE = 1 << 20, np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15
SEGMENT = "anchor long, segment long, text_key long, start int, size int"


class Hasher:
    """Hashes of all substrings of a piece of text from running sums modulo 2**64."""

    def __init__(self) -> None:
        with np.errstate(over="ignore"):
            steps = np.full(PIECE + 1, BASE, np.uint64)
            back = np.full(PIECE + 1, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverse = np.cumprod(steps), np.cumprod(back)
        self.letters = np.random.default_rng(3).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def load(self, text: np.ndarray) -> None:
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.letters[text] * self.powers[:len(text)], out=self.sums[1:])

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def lowest_ahead(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    many = len(x) - width + 1
    blocks = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:many], before[width - 1:width - 1 + many])


def segments(texts: list[bytes], length: int, hasher: Hasher, anchor: int = 128) -> list[np.ndarray]:
    """Anchor hash, segment hash, number of the text, start and size of every segment of the texts.

    Together the texts have at most ``PIECE`` bytes.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    hasher.load(text)
    short = hasher.hashes(slice(0, len(text) - anchor + 1), slice(anchor, len(text) + 1))
    place = np.arange(len(short), dtype=np.uint64)
    owner = (lowest_ahead((short & ~PLACE) | place, length - anchor + 1) & PLACE).astype(np.int64)
    number = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:len(owner)]
    starts = np.flatnonzero(np.arange(len(owner)) + length <= ends[number])
    new = np.ones(len(starts), bool)
    new[1:] = (owner[starts[1:]] != owner[starts[:-1]]) | (number[starts[1:]] != number[starts[:-1]])
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] + length
    whose = number[first]
    return [short[owner[first]].view(np.int64), hasher.hashes(first, last).view(np.int64), whose,
            first - (ends - np.diff(ends, prepend=0))[whose], last - first]


def find_segments(length: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()

        def take(keys: list[int], offsets: list[int], texts: list[bytes]) -> pd.DataFrame:
            anchor, segment, whose, start, size = segments(texts, length, hasher)
            return pd.DataFrame({"anchor": anchor, "segment": segment, "text_key": np.array(keys)[whose],
                                 "start": start + np.array(offsets)[whose], "size": size})

        held: tuple[list, list, list] = ([], [], [])
        room = PIECE
        for frame in frames:
            for key, text in zip(frame["text_key"], frame["text"]):
                data = text.encode()
                for offset in range(0, len(data) - length + 1, PIECE - length + 1):
                    part = data[offset:offset + PIECE]
                    if len(part) > room:
                        yield take(*held)
                        held, room = ([], [], []), PIECE
                    for column, value in zip(held, (key, offset, part)):
                        column.append(value)
                    room -= len(part)
        if held[0]:
            yield take(*held)
    return find


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (symbols 0 to 256) in the order of their first ``depth`` symbols."""
    n, known = len(text), 7
    padded = np.append(text, np.zeros(known, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = key << 9 | padded[k:n + k]
    order, place, rank = np.arange(n), np.arange(n), np.zeros(n + 1, np.int64)
    while True:  # only the places of suffixes that are still alike are sorted again
        by = np.argsort(key, kind="stable")
        key, starts = key[by], order[place][by]
        order[place] = starts
        new = np.diff(key, prepend=-1) != 0
        first = np.flatnonzero(new)
        rank[starts] = np.repeat(place[first], np.diff(first, append=len(key))) + 1
        alike = ~(new & np.append(new[1:], True))
        place, starts = place[alike], starts[alike]
        if known >= depth or not place.size:
            return order
        key = rank[starts] * (n + 1) + rank[np.minimum(starts + known, n)]
        known *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """True where the ``length`` symbols from a position on also start elsewhere; 0 parts the texts."""
    n = len(text)
    order = sort_suffixes(text, length + 1)
    before = text[order - 1].astype(np.int16)  # the transform: the symbol before each suffix
    back = np.empty(n, np.int64)  # where the suffix that starts one earlier stands
    back[np.argsort(before, kind="stable")] = np.arange(n)
    # Copied texts have long runs of one symbol in the transform; a run is extended as a whole.
    first = np.flatnonzero(np.diff(before, prepend=-1))
    last = np.append(first[1:], n)
    run_at = np.repeat(np.arange(len(first)), last - first)
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for common in range(length):
        runs = run_at[high - 1] - run_at[low] + 1
        whose = np.repeat(np.arange(len(low)), runs)
        run = np.arange(len(whose)) - np.repeat(np.cumsum(runs) - runs - run_at[low], runs)
        if common:
            inside = before[first[run]] > 0
            run, whose = run[inside], whose[inside]
        if not run.size:
            break
        start = back[np.maximum(first[run], low[whose])]
        end = back[np.minimum(last[run], high[whose]) - 1] + 1
        by_place = np.argsort(start, kind="stable")
        start, end, whose, symbol = start[by_place], end[by_place], whose[by_place], before[first[run]][by_place]
        parts = np.flatnonzero((np.diff(whose) != 0) | (np.diff(symbol) != 0)) + 1
        low, high = start[np.append(0, parts)], end[np.append(parts, len(end)) - 1]
        new = ~border[high]
        low, high = low[new], high[new]
        border[high] = True
    found = np.zeros(n, bool)
    alike = np.flatnonzero(~border[1:n]) + 1
    found[order[alike]] = found[order[alike - 1]] = True
    return found


def compare_segments(length: int):
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, ["anchor"], 1_500):
            sizes = rows["size"].to_numpy()
            text = np.frombuffer(b"".join(x + b"\0" for x in rows["bytes"]), np.uint8).astype(np.int64) + 1
            first = np.cumsum(sizes + 1) - sizes - 1
            text[first + sizes] = 0
            whole = np.zeros(len(text), bool)
            for a, size in zip(first, sizes):
                whole[a:a + size - length + 1] = True
            at = np.flatnonzero(repeated_starts(text, length) & whole)
            if not at.size:
                continue
            whose = np.searchsorted(first, at, side="right") - 1
            new = np.append(True, (np.diff(at) != 1) | (np.diff(whose) != 0))
            last = np.append(np.flatnonzero(new)[1:], len(at)) - 1
            whose, begin = whose[new], (rows["start"].to_numpy() - first)[whose[new]]
            yield pd.DataFrame({"text_key": rows["text_key"].to_numpy()[whose], "start": at[new] + begin,
                                "end": at[last] + begin + length})
    return compare


def cut_spans(data: bytes, spans: list) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside all spans, and the spans joined where they overlap or touch."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    edges = [0, *(x for span in joined for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), [(a, b) for a, b in joined]


def remove_repeats(docs: DataFrame, length: int = 400, family: int = 4_000) -> DataFrame:
    """doc_id, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every document.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts at another place in the corpus, in the same document or another.
    Strings are judged on the texts as given and never cross documents. Null
    texts count as empty; texts shorter than ``length`` stay whole; repeated rows
    are repeated texts, so all of them lose what they share.

    Anchors with more than ``family`` different segments, as a very common line
    has, would outgrow a task; there every string is counted by its hash instead.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = publish(spark, texts.where(F.octet_length("text") >= length).select("text_key", "text").mapInPandas(
        find_segments(length), SEGMENT), "substrings", "segments")
    one = F.min(F.struct("text_key", "start", "size")).alias("one")
    kinds = publish(spark, found.groupBy("anchor", "segment").agg(F.count("*").alias("places"), one), "substrings", "kinds")
    repeated = found.join(kinds.where("places > 1").select("anchor", "segment"), ["anchor", "segment"], "left_semi").select(
        "text_key", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    several = publish(spark, kinds.groupBy("anchor").count().where("count > 1"), "substrings", "several")
    data = texts.select("text_key", F.encode("text", "UTF-8").alias("data"))

    def parts(anchors: DataFrame) -> DataFrame:
        """The segments of some anchors with their bytes, each from one text."""
        wanted = kinds.join(anchors.select("anchor"), "anchor", "left_semi").select("anchor", "one.*")
        wanted = wanted.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("parts"))
        part = F.explode("parts").alias("part")
        cut = F.substring(F.col("data"), F.col("part.start") + 1, F.col("part.size")).alias("bytes")
        return data.join(wanted, "text_key").select("text_key", "data", part).select(
            "text_key", "part.*", cut).dropDuplicates(["text_key", "start"])

    compared = parts(several.where(F.col("count") <= family)).repartition("anchor").sortWithinPartitions(
        "anchor").mapInPandas(compare_segments(length), "text_key long, start int, end int")
    large = several.where(F.col("count") > family)
    if not large.isEmpty():
        steps = F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("step")
        strings = parts(large).select("*", steps).select(
            "anchor", "text_key", (F.col("start") + F.col("step")).alias("start"),
            F.xxhash64(F.substring(F.col("bytes"), F.col("step") + 1, F.lit(length))).alias("string"))
        strings = publish(spark, strings, "substrings", "strings")
        twice = strings.groupBy("anchor", "string").count().where("count > 1").select("anchor", "string")
        compared = compared.unionByName(strings.join(twice, ["anchor", "string"], "left_semi").select(
            "text_key", "start", (F.col("start") + length).alias("end")))
    spans = repeated.unionByName(compared).groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = F.udf(lambda text, spans: cut_spans(text.encode(), spans),
                "kept binary, spans array<struct<start:int,end:int>>", useArrow=True)
    return texts.join(spans, "text_key", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
            "doc_id", "n_bytes", "cut.*")
