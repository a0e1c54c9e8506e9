"""Language of web pages, by Bayes' rule over four kinds of evidence.

The main text gives a likelihood per language from its letter triples. What the
page declares in its markup and what its address says are further evidence,
weighted by how often each such sign goes with each language across all pages.
The host's other pages give the prior, smoothed towards its domain's and that
towards all pages'. All counts come from grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonbook.llm.wrappers import main_text
from lessonbook.sources.sinks import publish

#: Letter triples are hashed to this many counts per language.
TRIPLES = 1 << 14


def triples(text: str | None) -> np.ndarray:
    """Counts of the hashed letter triples of the whole text."""
    words = "".join(c if c.isalpha() else " " for c in set(text or ""))
    letters = (text or "").translate({ord(c): " " for c, w in zip(set(text or ""), words) if w == " "})
    codes = np.frombuffer((" " + " ".join(letters.lower().split()) + " ").encode("utf-32-le"), np.uint32).astype(np.int64)
    if len(codes) < 3:
        return np.zeros(TRIPLES, np.int64)
    return np.bincount((codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 2654435761 % (1 << 32) >> 18, minlength=TRIPLES)


def learn_letters(labelled: DataFrame, most_rows: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each triple in them, from ``labelled`` (text, lang).

    Every language in it counts, each with at most ``most_rows`` of its rows.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", F.xxhash64("text", "lang").alias("row"))
    # Hashes are chosen first, one of each share of a language's rows, so that only the sample's texts move;
    # of equal rows one is read.
    chosen = known.groupBy("lang", F.pmod("row", F.lit(most_rows))).agg(F.min("row").alias("row")).select("row")
    sample = known.join(F.broadcast(chosen), "row").dropDuplicates(["row"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                counts[lang] = counts.get(lang, 0) + triples(text)
        if counts:
            yield pd.DataFrame({"lang": list(counts), "counts": [c.astype(np.int64).tobytes() for c in counts.values()]})

    totals: dict[str, np.ndarray] = {}
    for row in sample.repartition(4).mapInPandas(count, "lang string, counts binary").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    langs = sorted(totals)
    counts = np.array([totals[lang] for lang in langs], float).reshape(len(langs), TRIPLES) + 0.5
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def _softmax(scores: Column) -> Column:
    lifted = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(lifted, lambda x: x / F.aggregate(lifted, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, labelled: DataFrame, most_rows: int = 2000, trust: int = 50,
                       smoothing: float = 5.0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``lang`` and its ``probability``.

    ``labelled`` (text, lang) names the languages to tell apart; at most
    ``most_rows`` rows of each, chosen by hash, teach its letters. Triples in a text are
    not independent, so together they count as ``trust`` of them. Each prior counts as ``smoothing`` pages of the
    wider group. A page without text, url or html is judged by what is left,
    in the end by the languages of all pages. Without labelled rows the result is null.
    """
    spark = pages.sparkSession
    langs, letters = learn_letters(labelled, most_rows)

    def likelihood(html: str | None) -> list[float]:
        counts = triples(main_text(html, None))
        return (letters @ counts * (min(trust, counts.sum()) / max(1, counts.sum()))).tolist()

    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*?\slang=[\"']?([a-z]+)", 1))
    folder = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*/([A-Za-z]{2})(?:[/?#]|$)", 1))
    seen = pages.select(
        "page_id", "url", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        declared.alias("declared"), F.concat_ws("/", F.regexp_extract(host, r"([^.]+)$", 1), folder).alias("suffix"),
        F.udf(likelihood, "array<double>", useArrow=True)("html").alias("letters"))
    seen = publish(spark, seen.withColumn("_share", _softmax(F.col("letters"))), "languages", "pages")
    if not langs:
        return seen.select("page_id", "url", F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"))

    def totals(*keys: str) -> DataFrame:
        sums = F.array(*[F.coalesce(F.sum(F.col("_share")[k]), F.lit(0.0)) for k in range(len(langs))])
        return seen.groupBy(*keys).agg(sums.alias("n"))

    def smooth(counts: str, wider: str) -> Column:
        """Shares of the languages in a group, as if it had ``smoothing`` more pages like the wider one."""
        size = F.aggregate(counts, F.lit(smoothing), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda n, p: (n + smoothing * p) / size)

    every = totals().first()["n"]
    overall = [(n + 1) / (sum(every) + len(langs)) for n in every]
    everywhere = F.array(*[F.lit(p) for p in overall])
    domains = totals("domain").withColumn("wide", everywhere).select("domain", smooth("n", "wide").alias("wide"))
    hosts = totals("host", "domain").join(domains, "domain").select("host", smooth("n", "wide").alias("prior"))

    def sign(column: str) -> DataFrame:
        """How much more often each language goes with the sign than it occurs."""
        shares = totals(column).withColumn("wide", everywhere).select(column, smooth("n", "wide").alias("p"))
        return shares.select(column, F.zip_with("p", everywhere, lambda p, q: F.log(p / q)).alias(f"{column}_says"))

    judged = seen
    for name, table, key in (("hosts", hosts, "host"), ("declared", sign("declared"), "declared"),
                             ("suffixes", sign("suffix"), "suffix")):
        judged = judged.join(publish(spark, table, "languages", name), key)
    evidence = ["letters", "declared_says", "suffix_says"]
    total = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), map(F.col, evidence),
                   F.transform("prior", lambda p: F.log(p)))
    names = F.array(*[F.lit(lang) for lang in langs])
    judged = judged.select("page_id", "url", _softmax(total).alias("shares"))
    best = F.array_max("shares")
    return judged.select("page_id", "url", names[F.array_position("shares", best).cast("int") - 1].alias("lang"),
                         best.alias("probability"))
