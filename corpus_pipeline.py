"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on everything its predecessor
kept and returns a DataFrame, which ``run`` writes as Parquet and reads again for
the next one.  All stages but the last return the columns of ``documents``.

Decisions are matched to rows by id and text, so a repeated or missing id never
removes another document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import hyperminhash, hypervectors, pattern_packing, quality_rules, secret_lexer
from cellscope.llm.texts import stage, unused_name
from cellscope.sources.lake import read_table

# Numbers, codes and addresses say nothing about the language of the words around them.
NO_WORD = r"\S*[0-9@]\S*"
# Similarity from which documents are duplicates, and bands short enough to find all such pairs.
DUPLICATE_SIMILARITY, BAND_WIDTH = 0.8, 6


def _row_key():
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected.doc_id``."""
    key = unused_name(docs, "key")
    gone = rejected.select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, _row_key()).join(gone, key, "left_anti").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    verdicts = quality_rules.quality_verdicts(docs.withColumn("doc_id", _row_key()))
    return _without(docs, verdicts.where(~F.col("kept")))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the table."""
    words = docs.withColumn("doc_id", _row_key()).withColumn("text", F.regexp_replace("text", NO_WORD, " "))
    predicted = stage(hypervectors.predict_language(
        words, hypervectors.fit_profiles(docs), keep=("doc_id", "lang")), "languages")
    return _without(docs, predicted.where((F.col("lang_pred") == hypervectors.UNKNOWN) | (
        F.col("score") < hypervectors.least_score(predicted))))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    groups = stage(hyperminhash.near_duplicates(
        docs.withColumn("doc_id", _row_key()), DUPLICATE_SIMILARITY, BAND_WIDTH), "near-duplicates")
    kept = _without(docs, groups.where(~F.col("kept")))
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    key = unused_name(docs, "key")
    again = docs.withColumn(key, _row_key()).join(repeated.withColumnRenamed("doc_id", key), key, "left_semi")
    return _without(kept, repeated).unionByName(again.dropDuplicates([key]).select(*docs.columns))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask; texts without any stay as they are."""
    masked = secret_lexer.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all remaining documents into training sequences."""
    return pattern_packing.pack_pieces(pattern_packing.token_pieces(docs))


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
