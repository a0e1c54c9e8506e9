"""Jobs over whole tables: each reads ``<location>/<table>.parquet`` and runs one operator on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonbook.llm import (
    alignment, languages, mixing, neighbours, packing, pii, pivots, quality, repair, simhash, substrings,
    toxicity, wrappers,
)
from lessonbook.sources.sinks import publish


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose SimHash fingerprints link within 2 bits, one component_id per group."""
    found = simhash.near_duplicate_groups(read(spark, location, "documents"), words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document; a third of the ids, by checksum, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = quality.score_quality(read(spark, location, "documents"), read(spark, location, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """The training order of all documents by source: block, pass, release, deadline and slot."""
    return mixing.mix_sources(read(spark, location, "documents").select("doc_id", "source"))


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Vectors of one label linked from a cosine of 0.98 on, with the one to keep of each component."""
    return pivots.near_duplicate_vectors(read(spark, location, "embeddings"), least=0.98)


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    rows = read(spark, location, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, location, "documents"), tokenizers, 2048)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Where personal data stands in each document, with a count per kind."""
    found = read(spark, location, "documents").select("doc_id", pii.personal_data("text").alias("found"))

    def base(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(base(k)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS],
                        F.sha2(_listed(base(*pii.BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def page_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every page from its text, markup, address and host."""
    return languages.identify_languages(read(spark, location, "pages"), read(spark, location, "documents"))


def without_repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document is left without strings of 400 bytes that occur elsewhere, and what it reads.

    A cut may part the bytes of a character; ``text`` has a replacement character there.
    """
    cut = substrings.remove_repeats(read(spark, location, "documents"), length=400)
    kept = F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - kept).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page."""
    found = wrappers.extract_main_text(read(spark, location, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignment(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, weighed by how common each pair of ids is."""
    aligned = alignment.align_tokens(read(spark, location, "documents"), tokenizers)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair, and a checksum of the repaired turns."""
    found = publish(turns.sparkSession, repair.audit_conversations(turns), "repair", "audits")
    sums = repair.checksum_conversations(repair.repair_conversations(turns, found))
    return found.join(sums.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        *found.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by checksum, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.score_toxicity(read(spark, location, "documents"), read(spark, location, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
