"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, location) and returns a DataFrame; ``location``
holds the tables as Parquet. A stage's result is written to the shared folder
and read back before the next stage starts, so a lost executor costs files to
read again and no recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.llm import mixing, packing, pii, quality, simhash
from lessonbook.llm.jobs import read
from lessonbook.sources.sinks import publish


def keep_good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, read(spark, location, "labels"), column="_quality")
    return scored.where("_quality >= 0.5").drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each SimHash near-duplicate group."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_bits=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_personal_data(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Put the documents in an order that holds the sources to their target shares; scarce ones are read more than once.

    Columns of the documents that are named like those of the mix pass under other names and keep theirs.
    """
    held = {c: f"_{c}_" for c in mixing.PLACE if c in docs.columns}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(held)).orderBy("slot", "doc_id")
    return mixed.drop(*mixing.PLACE).withColumnsRenamed({other: c for c, other in held.items()}).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut the documents into token pieces and give each its place in a sequence of 2048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, capacity=2048), capacity=2048)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mixing", mix_to_target_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages in order over ``documents``; returns the packed pieces."""
    docs = read(spark, location, "documents")
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, location), "corpus_pipeline", name.replace(" ", "_"))
    return docs
