"""Toxicity scores on held-out rows and unseen spellings (all texts are made up; "toxic" words are harmless)."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from lessonbook.llm import toxicity


def plain_strings(text):
    """Each word's strings of 3 to 5 characters, one list per word."""
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return [[w[k:k + n] for n in (3, 4, 5) for k in range(len(w) - n + 1)] for w in (f" {word} " for word in words)]


def test_strings_have_their_share_in_the_mean_of_words(monkeypatch):
    texts = ["One two-three, ÉTÉ a", None, "", "...", "x" * 70 + " one one", "one two three four five six seven"]
    for size in (16, 1 << 19):
        monkeypatch.setattr(toxicity, "CHARACTERS", size)
        for text, (strings, shares) in zip(texts, toxicity.string_weights(texts)):
            if size == 16 and text and len(text) > 70:
                continue  # Words longer than a part count as several.
            wanted = Counter()
            words = plain_strings(text or "")
            for word in words:
                for string in word:
                    wanted[string] += 1 / len(word) / len(words)
            assert np.allclose(np.sort(shares), np.sort(list(wanted.values())))


def sentence(draw, own):
    return " ".join(draw.choices(["lesson", "studio", "monday", "window", "garden", "coffee", "music"], k=30) + own)


def test_held_out_rows_and_new_spellings(spark):
    draw = random.Random(2)
    rude = ["grumbleface", "snotwaffle"]
    texts = [(k, sentence(draw, [draw.choice(rude)] if k % 3 == 0 else ["friend"])) for k in range(600)]
    new = [(1000, sentence(draw, ["grumblefaces!"])), (1001, sentence(draw, ["grumblfacee"])), (1002, sentence(draw, ["hello"])),
           (1003, None), (1004, ""), (None, sentence(draw, ["SNOTWAFFLE"]))]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t in texts + new], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(600)] + [(None, 1, 1), (2000, 0, None), (1, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(docs.repartition(3), labels, labels["doc_id"] < 400)
    assert scored.columns == docs.columns
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    held_out = [(found[k] >= 0.5) == (k % 3 == 0) for k in range(400, 600)]
    assert np.mean(held_out) > 0.98
    assert found[1000] > 0.5 and found[1001] > 0.5 and found[1002] < 0.5 and found[None] > 0.5
    assert found[1003] == found[1004] < 0.5
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.where("toxic = 1")).collect()} == {1.0}
    assert {r["score"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
