"""The four-stage labelling cascade and semantic histograms.

A value gets its label from the first stage that resolves it: pattern,
keyword, dictionary (nearest same-sounding term) and finally the n-gram
model, which never abstains.  Stages run on distinct values only, and each
stage sees only the values the earlier ones left unresolved; the labels are
joined back to the frequency rows once, so every input row keeps its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.rules import label_by_keyword, label_by_pattern
from cellscope.operators.classifier import NaiveBayesModel, predict_value_labels
from cellscope.operators.fuzzy import nearest_terms
from cellscope.session import shared_dir

MISSING_LABEL = "other"


def fill_missing_values(freq: DataFrame, token: str = "null") -> DataFrame:
    """Replace NULL values by a token, so that missing cells are labelled and
    counted as if they were that word."""
    return freq.withColumn("value", F.coalesce(F.col("value"), F.lit(token)))


def label_distinct_values(values: DataFrame, dictionary: DataFrame,
                          model: NaiveBayesModel | None) -> DataFrame:
    """``(value, semantic_type, stage)`` for each distinct non-NULL value."""
    # written once: every stage reads the distinct values, which may cost a scan of the corpus
    shared_dir(values.sparkSession)
    distinct = values.select("value").where(F.col("value").isNotNull()).distinct()
    ruled = distinct.select("value", label_by_pattern(F.col("value")).alias("p"),
                            label_by_keyword(F.col("value")).alias("k")).checkpoint()
    by_rule = ruled.where(F.col("p").isNotNull() | F.col("k").isNotNull()).select(
        "value",
        F.coalesce("p", "k").alias("semantic_type"),
        F.when(F.col("p").isNotNull(), F.lit("pattern")).otherwise(F.lit("keyword")).alias("stage"))
    unresolved = ruled.where(F.col("p").isNull() & F.col("k").isNull()).select("value")
    nearest = nearest_terms(unresolved, dictionary)
    by_dictionary = nearest.select("value", F.col("label").alias("semantic_type"),
                                   F.lit("dictionary").alias("stage"))
    out = by_rule.unionByName(by_dictionary)
    if model is not None:
        rest = unresolved.join(nearest.select("value"), "value", "left_anti")
        by_model = predict_value_labels(rest, model).select(
            "value", F.col("label").alias("semantic_type"), F.lit("model").alias("stage"))
        out = out.unionByName(by_model)
    return out


def label_values(freq: DataFrame, dictionary: DataFrame, model: NaiveBayesModel | None) -> DataFrame:
    """Add ``semantic_type`` and ``stage`` to every frequency row.

    A NULL value is ``other`` with stage ``missing``.  Without a model, values
    no earlier stage resolves keep a NULL label.
    """
    labels = label_distinct_values(freq, dictionary, model)
    joined = freq.join(labels, "value", "left")
    missing = F.col("value").isNull()
    return joined.select(
        *[c for c in freq.columns],
        F.when(missing, F.lit(MISSING_LABEL)).otherwise(F.col("semantic_type")).alias("semantic_type"),
        F.when(missing, F.lit("missing")).otherwise(F.col("stage")).alias("stage"))


def semantic_type_counts(labelled: DataFrame, key: list[str]) -> DataFrame:
    """Histogram: cells per column key and semantic type."""
    return (labelled.groupBy(*key, "semantic_type")
            .agg(F.sum("n").cast("bigint").alias("count")))


def dominant_labels(hist: DataFrame, key: list[str], k: int = 3, gap: float = 0.3) -> DataFrame:
    """One to ``k`` labels per column by the gap rule.

    Labels are taken in descending count order (ties by label); the next one
    is taken only while the previous share exceeds it by at most ``gap``.  A
    column whose counts are all 0 has its first label only.
    The per-column list holds one entry per label present, so it is bounded
    by the label set.
    """
    ranked = (hist.groupBy(*key)
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"),
                                                        F.col("semantic_type").alias("label"),
                                                        F.col("count").alias("count")))).alias("h"),
                   F.sum("count").cast("double").alias("total")))
    share = [F.try_divide(F.get("h", i)["count"], F.col("total")) for i in range(k)]
    taken = [F.lit(True)]
    for i in range(1, k):
        ok = (F.size("h") > i) & ((share[i - 1] - share[i]) <= F.lit(gap))
        taken.append(taken[-1] & ok)
    chosen = F.array(*[F.when(taken[i] & (F.size("h") > i), F.get("h", i)["label"]) for i in range(k)])
    return ranked.select(*key, F.filter(chosen, lambda x: x.isNotNull()).alias("labels"))
