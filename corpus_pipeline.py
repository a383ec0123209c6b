"""From raw documents to packed training sequences, one stored stage after another.

Documents that fail the quality rules go, one document of each group of near-duplicates
stays, secrets are masked, sources are mixed to their target weights, and the result is
packed into sequences. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.mixing import take_mix
from starledger.llm.packing import join_sequences, pack_best_fit, token_pieces
from starledger.llm.rules import keep_by_rules
from starledger.llm.secret_scan import mask_secrets
from starledger.llm.simhash import one_of_each
from starledger.sources.workdir import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_by_rules(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return one_of_each(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and their new length."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: token ids, and the pieces of documents that they are made of."""
    return join_sequences(pack_best_fit(token_pieces(docs)))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``; each result is written as Parquet and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
