"""The operators applied to the tables of one folder.

Every function takes a session and a folder with ``documents.parquet`` (and
``labels.parquet`` where stated) and works on all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import (compression_toxicity, hyperminhash, hypervectors, license_join, merge_dropout,
                           pattern_packing, quality_classifier, quality_rules, secret_lexer, source_divergence,
                           target_resampling)
from cellscope.sources.lake import read_table


def id_remainder(divisor: int) -> Column:
    """A stable split of documents: checksum of the id as text, by ``divisor``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % divisor


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices per document."""
    return license_join.notice_summary(license_join.find_notices(read_table(spark, root, "documents")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules per document."""
    return quality_rules.quality_verdicts(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    pieces = pattern_packing.token_pieces(read_table(spark, root, "documents", "doc_id", "text"))
    return pattern_packing.pack_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return hyperminhash.near_duplicates(read_table(spark, root, "documents", "doc_id", "text"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_lexer.secret_summary(secret_lexer.find_secrets(read_table(spark, root, "documents")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document; a quarter of them teaches nothing."""
    docs, held_out = read_table(spark, root, "documents", "doc_id", "text", "lang"), id_remainder(4) == 2
    profiles = hypervectors.fit_profiles(docs.where(~held_out))
    return hypervectors.predict_language(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def dropout_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Each document's subword ids under seeded merge dropout."""
    return merge_dropout.encode_documents(read_table(spark, root, "documents", "doc_id", "text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score per document, learnt from ``labels``; a third of them teaches nothing."""
    docs, held_out = read_table(spark, root, "documents", "doc_id", "text"), id_remainder(3) == 1
    model = compression_toxicity.fit_toxicity(docs, read_table(spark, root, "labels", "doc_id", "toxic").where(~held_out))
    return compression_toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are drawn so that the sample resembles the texts of ``benchmark``."""
    return target_resampling.resample(read_table(spark, root, "documents", "doc_id", "text"),
                                      read_table(spark, root, "benchmark", "text"))


def classified_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, learnt from ``labels``; a fifth of them teaches nothing."""
    docs, held_out = read_table(spark, root, "documents", "doc_id", "text"), id_remainder(5) == 0
    model = quality_classifier.fit_quality(docs, read_table(spark, root, "labels", "doc_id", "quality").where(~held_out))
    return quality_classifier.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that each overuses."""
    return source_divergence.source_divergence(read_table(spark, root, "documents", "lang", "source", "text"))
