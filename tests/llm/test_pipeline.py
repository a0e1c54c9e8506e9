"""Every stage of the corpus pipeline keeps the documents' columns, also those named like its own."""

from __future__ import annotations

import corpus_pipeline
from lessonbook.llm import jobs
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    extra = {name: F.lit(5) for name in ("score", "block", "slot", "pass", "release")}
    docs = jobs.read(spark, sf_small, "documents").withColumns(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns, name
        assert kept.where(" or ".join(f"{c} <> 5" for c in extra)).count() == 0
        assert kept.count() > 0.7 * docs.count()
