"""The jobs of this package on a folder of tables: each reads whole tables and returns its full result.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality,
toxic) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.collocations import find_collocations
from starledger.llm.mixing import mix_sources
from starledger.llm.packing import ID, pack_best_fit, token_pieces
from starledger.llm.quality_model import score_quality
from starledger.llm.repeats import remove_repeats
from starledger.llm.rules import judge_by_rules
from starledger.llm.secret_scan import find_secrets
from starledger.llm.simhash import near_duplicates
from starledger.llm.top_k import top_k
from starledger.llm.toxicity import score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of all documents lie in sequences of 2048 tokens, with a CRC-32 of each piece's ids as 32-bit numbers."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(np.frombuffer(piece, ID).astype("<u4")) for piece in ids.to_pylist()], pa.int64())

    packed = pack_best_fit(token_pieces(_table(spark, data_dir, "documents")))
    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts per pattern, all spans as text, and a digest of those found by patterns.

    A span is all that its pattern matches: for an assigned value, from the credential's name on.
    """
    found = find_secrets(_table(spark, data_dir, "documents"), with_names=True)

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    by_pattern = F.filter("spans", lambda span: span["kind"] != "guess")
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of each document, and whether the quality rules keep it."""
    judged = judge_by_rules(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by a model fitted on the labelled ones that are not held out."""
    scored = score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte stretches that occur earlier."""
    return remove_repeats(_table(spark, data_dir, "documents")).drop("spans")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings, in steps of 1/64, for every twentieth one."""
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double")).cast("double")))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", steps.alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20, id_col="vec_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the smallest id among its near-duplicates."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than chance."""
    return find_collocations(_table(spark, data_dir, "documents"))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from word lists, patterns and the labels that are not held out."""
    scored = score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
