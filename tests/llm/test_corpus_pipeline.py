"""The corpus pipeline on the smallest tables: bad documents and copies go, clean ones stay."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_in_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    clean = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id", "left_semi")
    good = corpus_pipeline.good_quality(spark, docs, sf001).cache()
    assert good.columns == docs.columns
    assert good.join(clean, "doc_id", "left_semi").count() >= 0.97 * clean.count()
    assert good.join(labels.where("quality = 0 or toxic = 1"), "doc_id", "left_semi").count() <= 5

    extra = good.withColumn("kept", F.lit(1)).withColumn("digest", F.lit("x"))
    once = corpus_pipeline.without_copies(spark, extra.union(extra), sf001)
    assert once.columns == extra.columns
    assert once.count() == good.select(F.coalesce("text", F.lit(""))).distinct().count()
    masked = corpus_pipeline.without_secrets(spark, good, sf001)
    assert masked.columns == docs.columns and masked.count() == good.count()
    assert masked.where("text rlike 'AKIA[A-Z0-9]{16}' or n_chars != length(text)").count() == 0
