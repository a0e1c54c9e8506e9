"""A quality classifier: random-indexing word vectors, pooled, and a small network.

Random indexing gives every word a sparse random index vector; its word vector
is that plus the index vectors of its neighbours, summed over all documents. A
document is the mean and the spread of its word vectors and of the index vectors
of its word shapes: letter case, digits, punctuation, and whether a word repeats
the one before it. A two-layer network scores it, and a temperature fitted on
rows kept from training makes the score a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq
from string import punctuation
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.llm.batches import send_small_batches

#: Words and their shapes are hashed to so many vectors of this size, whatever the corpus.
WORDS, SHAPES, SIZE = 1 << 16, 4096, 32
#: Texts whose neighbours are added up at once.
TEXTS = 200
UPPER, LOWER, DIGITS = re.compile(r"[A-ZÀ-ÖØ-Þ]+"), re.compile(r"[^\W\d_A-Z]+"), re.compile(r"[0-9]+")
SAME = 1
SUMS = [f"n{k}" for k in range(SIZE)]


class Model(NamedTuple):
    """All that scoring a text takes; ``words`` and ``shapes`` have one vector per hash."""

    words: np.ndarray
    shapes: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def word_numbers(text: str | None) -> np.ndarray:
    """The hash of every word in the whole text, in order, without its case and outer punctuation; never 0."""
    words = (text or "").lower().split()
    known = {word: 1 + crc32(word.strip(punctuation).encode()) % (WORDS - 1) for word in set(words)}
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def word_shapes(text: str | None) -> np.ndarray:
    """The hashed shape of every word in the whole text, in order."""
    text = text or ""
    words = text.split()
    shapes = DIGITS.sub("0", LOWER.sub("a", UPPER.sub("A", text))).split()
    known = {shape: 2 + crc32(shape.encode()) % (SHAPES - 2) for shape in set(shapes)}
    found = np.fromiter(map(known.__getitem__, shapes), np.int64, len(shapes))
    found[1:][np.fromiter(map(eq, words, words[1:]), bool, max(0, len(words) - 1))] = SAME
    return found


def index_entries(many: int) -> tuple[np.ndarray, np.ndarray]:
    """Sparse random vectors as the places and signs of four entries each; number 0 is the zero vector."""
    random = np.random.default_rng(7)
    places, signs = random.integers(0, SIZE, (many, 4)), random.choice([-1, 1], (many, 4))
    signs[0] = 0
    return places, signs


def index_vectors(many: int) -> np.ndarray:
    places, signs = index_entries(many)
    vectors = np.zeros((many, SIZE), np.float32)
    np.add.at(vectors, (np.arange(many)[:, None], places), signs)
    return vectors


def neighbour_sums(docs: DataFrame) -> np.ndarray:
    """For every word the index vectors of its neighbours in all ``docs``; those next to it count twice."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, signs = index_entries(WORDS)
        sums = np.zeros(WORDS * SIZE, np.int64)
        gap = np.zeros(2, np.int64)
        for frame in frames:
            for start in range(0, len(frame), TEXTS):
                texts = frame["text"].iloc[start:start + TEXTS]
                words = np.concatenate([part for text in texts for part in (word_numbers(text), gap)])
                for apart in (1, 2):
                    for one, other in ((words[apart:], words[:-apart]), (words[:-apart], words[apart:])):
                        for k in range(4):
                            np.add.at(sums, one * SIZE + places[other, k], signs[other, k] * (3 - apart))
        sums = sums.reshape(WORDS, SIZE)
        seen = 1 + np.flatnonzero(sums[1:].any(axis=1))
        yield pd.DataFrame(sums[seen], columns=SUMS).assign(word=seen)

    parts = docs.select("text").mapInPandas(count, ", ".join(f"{c} long" for c in (*SUMS, "word")))
    totals = np.zeros((WORDS, SIZE), np.float32)
    for row in parts.groupBy("word").agg(*[F.sum(c) for c in SUMS]).collect():
        totals[row[0]] = row[1:]
    return totals


def _pool(numbers: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if not len(numbers):
        return np.zeros(2 * SIZE)
    kinds, counts = np.unique(numbers, return_counts=True)
    share = counts / len(numbers)
    mean = share @ vectors[kinds]
    return np.concatenate([mean, np.sqrt(np.maximum(0, share @ vectors[kinds] ** 2 - mean ** 2))])


def pool(text: str | None, words: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of the text's words and of their shapes; zeros for a text without words."""
    return np.concatenate([_pool(word_numbers(text), words), _pool(word_shapes(text), shapes)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _logit(layers: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    first, bias, second, last = layers
    return np.tanh(x @ first + bias) @ second + last


def fit(x: np.ndarray, y: np.ndarray, words: np.ndarray, shapes: np.ndarray, hidden: int = 24,
        steps: int = 600) -> Model:
    """The network for pooled vectors ``x`` and labels ``y``, trained with Adam on four fifths of the rows."""
    random = np.random.default_rng(11)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / spread
    kept = np.arange(len(x)) % 5 == 4
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    inputs, wanted = x[~kept], y[~kept]
    for step in range(1, steps + 1):
        inner = np.tanh(inputs @ layers[0] + layers[1])
        error = (_sigmoid(inner @ layers[2] + layers[3]) - wanted) / len(wanted)
        back = np.outer(error, layers[2]) * (1 - inner ** 2)
        slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(axis=0), inner.T @ error + 1e-4 * layers[2],
                  np.array([error.sum()])]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope ** 2
            layers[k] -= 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    side, logits = 2 * y[kept] - 1, _logit(tuple(layers), x[kept])
    choices = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, -side * logits / t).sum() for t in choices]
    temperature = float(choices[int(np.argmin(losses))]) if kept.any() else 1.0
    return Model(words, shapes, centre, spread, tuple(layers), temperature)


def score_text(text: str | None, model: Model | None, prior: float = 0.5) -> float:
    """Probability that the text is of label 1; ``prior`` where there is no model."""
    if model is None:
        return prior
    x = (pool(text, model.words, model.shapes) - model.centre) / model.spread
    return float(_sigmoid(_logit(model.layers, x) / model.temperature)[0])


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 4000) -> tuple:
    """(model, prior) from at most ``most_rows`` labelled documents, chosen by a hash of doc_id.

    The word vectors come from all of ``docs``, only the network from the labels.
    ``usable`` limits the rows of ``labels`` that may be learned from. Rows with
    a null id or label are left out, and so are ids labelled both 0 and 1. With
    no labels, or labels of one kind only, there is no model, and the prior is
    the share of label 1 (0.5 without labels).
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    known = known.where(usable) if usable is not None else known
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where(
        "quality = other").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    chosen = {r["doc_id"]: r["quality"] for r in known.collect()}
    prior = sum(chosen.values()) / len(chosen) if chosen else 0.5
    if len(set(chosen.values())) < 2:
        return None, prior
    few = F.broadcast(spark.createDataFrame(list(chosen.items()), "doc_id long, quality int"))
    texts = docs.select("doc_id", "text").join(few, "doc_id")
    index, shapes = index_vectors(WORDS), index_vectors(SHAPES)
    words = neighbour_sums(docs)
    words = words / (np.linalg.norm(words, axis=1, keepdims=True) + 1e-6) + 0.5 * index
    pooled = F.udf(lambda text: pool(text, words, shapes).tolist(), "array<double>", useArrow=True)
    rows = sorted(texts.select("doc_id", "quality", pooled("text").alias("x")).dropDuplicates(["doc_id"]).collect(),
                  key=lambda r: crc32(str(r["doc_id"]).encode()))
    y = np.array([r["quality"] for r in rows], float)
    return (fit(np.array([r["x"] for r in rows]), y, words, shapes) if len(set(y)) == 2 else None), prior


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 4000,
                  column: str = "score") -> DataFrame:
    """``docs`` with a ``column``, which replaces one of that name: the probability that a document is of good quality, from its text alone.

    Every row is scored over its whole text; null and empty texts are scored as
    texts without words. ``train`` says which labels count.
    """
    send_small_batches(docs.sparkSession)
    model, prior = train(docs, labels, usable, most_rows)
    score = F.udf(lambda text: score_text(text, model, prior), "double", useArrow=True)
    return docs.withColumn(column, score("text"))
