"""Clean a corpus of documents and pack it for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and returns the
documents that stay, with the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.llm.exact_dedup import mark_exact_copies
from payframe.llm.near_dedup import mark_near_duplicates
from payframe.llm.packing import pack_documents
from payframe.llm.quality import grade_documents, label_grades, train_quality
from payframe.llm.secrets import redacted, scan_secrets
from payframe.session import Scratch
from payframe.sources.tables import table_path


def _packed_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and, in one column, all else, so that no name can clash with a result's."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    return docs.select("doc_id", "text", others.alias("others"))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the doc_id and text of a row in ``kept``, each once."""
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")).distinct()
    rows = _packed_rows(docs).withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_text"))
    once = rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return once.select("doc_id", "text", "others.*").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of poor quality and toxic ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train_quality(docs, label_grades(labels))
    graded = grade_documents(_packed_rows(docs), model, carry=["text", "others"])
    return graded.where("kept").select("doc_id", "text", "others.*").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, mark_exact_copies(docs).where("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _only(docs, mark_near_duplicates(docs).where("kept"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in every document; a document with secrets stays."""
    found = scan_secrets(_packed_rows(docs), carry=["others"]).withColumn("masked", redacted())
    length = F.length("masked").cast("bigint")
    clean = found.select("doc_id", F.col("masked").alias("text"), "others.*", length.alias("masked_chars"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.col("masked_chars"))
    return clean.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
