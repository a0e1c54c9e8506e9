"""Toxicity scores from the parts of words, so that new spellings count too.

A word is the bag of its strings of three to five characters, its ends
included; each string has a vector, by hash. A word's vector is the mean of
these, a text's the mean of its words, and a linear softmax on it gives the
classes. The vectors and the softmax are trained together.

As all of this is linear, a string's vector times the softmax's weights is its
share in the scores, and a trained model needs to keep no more than that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings are hashed to so many vectors of this size.
STRINGS, SIZE = 1 << 16, 16
LENGTHS = (3, 4, 5)
WORD = re.compile(r"[^\W_]+")
#: Characters that are looked at together; a longer word counts as several.
CHARACTERS = 1 << 19


class Model(NamedTuple):
    """What each string adds to the log odds of label 1, and the log odds of a text without words."""

    shares: np.ndarray
    bias: float


def cut_texts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """The words of all texts in lower case, parted by spaces, in parts of limited size; with each word's text number."""
    whose, parts, room = [], [], CHARACTERS

    def joined() -> tuple[np.ndarray, str]:
        return np.repeat(whose, [part.count(" ") + 1 for part in parts]), f" {' '.join(parts)} "

    for k, text in enumerate(texts):
        words = " ".join(WORD.findall((text or "").lower()))
        start = 0
        while start < len(words):
            end = len(words)
            if end - start > CHARACTERS:
                end = words.rfind(" ", start + 1, start + CHARACTERS)
                end = end if end > 0 else start + CHARACTERS
            if end - start > room:
                yield joined()
                whose, parts, room = [], [], CHARACTERS
            whose.append(k)
            parts.append(words[start:end])
            room -= end - start
            start = end + (words[end:end + 1] == " ")
    if parts:
        yield joined()


def strings_of(words: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash number and word number of every string in words parted by spaces."""
    codes = np.frombuffer(words.encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = np.cumsum(codes == 32)
    found, whose = [], []
    for length in LENGTHS:
        many = max(0, len(codes) - length + 1)
        mixed = np.full(many, length, np.uint64)
        for k in range(length):
            mixed = (mixed ^ codes[k:k + many]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        # A space may only be the first or the last character.
        inside = spaces[length - 2:length - 2 + many] == spaces[:many]
        found.append((mixed[inside] >> np.uint64(7)).astype(np.int64) % STRINGS)
        whose.append(spaces[:many][inside] - 1)
    return np.concatenate(found), np.concatenate(whose)


def string_weights(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The strings of each text and their weights in its mean; nothing for texts without words."""
    found = [[np.zeros(0, np.int64)] for _ in texts], [[np.zeros(0)] for _ in texts]
    words = np.zeros(len(texts), np.int64)
    for whose, part in cut_texts(texts):
        strings, word = strings_of(part)
        weight, text = 1 / np.bincount(word)[word], whose[word]
        keys, place = np.unique(text * STRINGS + strings, return_inverse=True)
        weights = np.bincount(place, weight)
        edges = np.searchsorted(keys, np.arange(len(texts) + 1) * STRINGS)
        for k in np.unique(whose):
            found[0][k].append(keys[edges[k]:edges[k + 1]] % STRINGS)
            found[1][k].append(weights[edges[k]:edges[k + 1]])
        words += np.bincount(whose, minlength=len(texts))
    rows = []
    for strings, weights, many in zip(*found, words):
        strings, place = np.unique(np.concatenate(strings), return_inverse=True)
        rows.append((strings, np.bincount(place, np.concatenate(weights), len(strings)) / max(1, many)))
    return rows


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 40, together: int = 500,
        rate: float = 1.5, decay: float = 1e-3) -> Model:
    """Vectors and softmax for the weighted strings of labelled texts, by gradient descent with momentum.

    Strings are scaled by the root of their mean weight, so that rare ones can
    matter. In all, texts of label 1 count half as much as the others. The
    slopes of each round are summed over all texts, ``together`` at a time.
    """
    counts = np.bincount(labels, minlength=2)
    importance = np.where(labels == 1, counts[0] / (2 * counts[1]), 1) / len(rows)
    usual = np.zeros(STRINGS)
    for strings, share in rows:
        usual[strings] += share
    scale = 1 / np.sqrt(usual / len(rows) + 1e-5)
    softmax = np.random.default_rng(13).normal(0, SIZE ** -0.5, (SIZE, 2))
    weights = [np.zeros((STRINGS, SIZE)), softmax, np.zeros(2)]
    speeds = [np.zeros_like(w) for w in weights]
    for _ in range(rounds):
        vectors, softmax, bias = weights
        votes, pull, excess = (vectors @ softmax) * scale[:, None], np.zeros((STRINGS, 2)), np.zeros(2)
        for first in range(0, len(rows), together):
            some = rows[first:first + together]
            strings, share = (np.concatenate([row[part] for row in some]) for part in (0, 1))
            text = np.repeat(np.arange(len(some)), [len(row[0]) for row in some])
            odds = np.stack([np.bincount(text, v[strings] * share, len(some)) for v in votes.T], axis=1) + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - np.eye(2)[labels[first:first + together]]
            error *= importance[first:first + together, None]
            pull += np.stack([np.bincount(strings, share * e[text], STRINGS) for e in error.T], axis=1)
            excess += error.sum(axis=0)
        pull *= scale[:, None]
        slopes = pull @ softmax.T + decay * vectors, vectors.T @ pull, excess
        for weight, speed, slope, part in zip(weights, speeds, slopes, (1, 0.01, 0.1)):
            speed *= 0.9
            speed += slope
            weight -= rate * part * speed
    vectors, softmax, bias = weights
    shares = vectors @ (softmax[:, 1] - softmax[:, 0]) * scale
    return Model(shares.astype(np.float32), float(bias[1] - bias[0]))


def score_texts(texts: list[str | None], model: Model) -> np.ndarray:
    """Probability of label 1 for each text, over all of its words."""
    total, words = np.zeros(len(texts)), np.zeros(len(texts))
    for whose, part in cut_texts(texts):
        strings, word = strings_of(part)
        score = np.bincount(word, model.shares[strings]) / np.bincount(word)
        total += np.bincount(whose, score, len(texts))
        words += np.bincount(whose, minlength=len(texts))
    return 0.5 * (1 + np.tanh((total / np.maximum(1, words) + model.bias) / 2))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 3000) -> tuple[Model | None, float]:
    """(model, share of label 1) from at most ``most_rows`` documents of each label, chosen by a hash of doc_id.

    ``usable`` limits the rows of ``labels`` that may be learned from. Rows with
    a null id or label are left out, and so are ids labelled both 0 and 1.
    Without rows of both labels there is no model; the share is 0.5 without any.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    known = known.where(usable) if usable is not None else known
    known = known.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other")
    some = [known.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        most_rows) for label in (0, 1)]

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = string_weights(frame["text"].tolist())
            yield frame[["doc_id", "toxic"]].assign(strings=[s.astype(np.uint16).tobytes() for s, _ in rows],
                                                    shares=[w.astype(np.float32).tobytes() for _, w in rows])

    chosen = docs.select("doc_id", "text").join(F.broadcast(some[0].unionAll(some[1])), "doc_id").dropDuplicates(["doc_id"])
    rows = sorted(chosen.mapInPandas(weigh, "doc_id long, toxic int, strings binary, shares binary").collect())
    if len({r["toxic"] for r in rows}) < 2:
        return None, float(np.mean([r["toxic"] for r in rows])) if rows else 0.5
    weighed = [(np.frombuffer(r["strings"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows]
    found = np.array([r["toxic"] for r in rows])
    return fit(weighed, found), float(found.mean())


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 3000) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is toxic, from its text alone.

    Every row is scored over its whole text; null and empty texts are scored as
    texts without words. ``train`` says which labels count; without a model, all
    rows get the share of label 1. A column named ``score`` is replaced.
    """
    model, share = train(docs, labels, usable, most_rows)
    if model is None:
        return docs.withColumn("score", F.lit(share))

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts.tolist(), model), dtype=float)

    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))
