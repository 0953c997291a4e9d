"""Multinomial naive Bayes over character n-grams, as relational plans.

Training is two grouped counts: grams per (label, gram) and examples per
label.  The model is the table ``(label, gram, weight, log_prior, log_norm)``
with ``weight = ln((c + alpha) / alpha)``, which is zero for unseen pairs, so
the table stays sparse.

Prediction deals the values out once, by digest, and looks their grams up in the
broadcast model where they lie, so grams and scores per label are never shuffled.
Grams carry the digest of their value: a long value costs memory in proportion to its
length.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.text import ngram_rows
from cellscope.plans.joins import broadcast_if_small
from cellscope.session import shared_dir

# Grams that a broadcast model may hold, at about 250 bytes each with the weights of 23 labels.
BROADCAST_GRAMS = 4_000_000
# Values that one task scores: their sums take about 300 bytes each.
TASK_VALUES = 100_000


def example_ngrams(examples: DataFrame, lo: int = 3, hi: int = 7) -> DataFrame:
    """``(example_id, gram, tf)`` for every example (empty ones give none)."""
    return (ngram_rows(examples, "example", ["example_id"], lo, hi)
            .groupBy("example_id", "gram").agg(F.count(F.lit(1)).alias("tf")))


def encode_labels(examples: DataFrame, extra: str = "other") -> DataFrame:
    """Training labels plus ``extra`` numbered from 0 in sorted order.

    The label table has one row per label, so the numbering window is tiny.
    """
    labels = examples.select("label").union(examples.sparkSession.range(1).select(F.lit(extra).alias("label")))
    return (labels.distinct()
            .select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_id")))


@dataclass
class NaiveBayesModel:
    """Fitted model: sparse weights and the per-label class table."""
    weights: DataFrame   # label, gram, c, weight
    classes: DataFrame   # label, n_examples, log_prior, log_norm
    alpha: float

    def table(self) -> DataFrame:
        """``(label, gram, weight, log_prior, log_norm)`` for pairs with c > 0."""
        return (self.weights.join(F.broadcast(self.classes), "label")
                .select("label", "gram", "weight", "log_prior", "log_norm"))


def train_value_classifier(examples: DataFrame, alpha: float = 1.0,
                           lo: int = 3, hi: int = 7) -> NaiveBayesModel:
    """Fit multinomial naive Bayes on ``(label, example)`` rows.

    Duplicated examples count each time; empty examples count in the priors
    only.  Priors are not smoothed.
    """
    shared_dir(examples.sparkSession)
    grams = ngram_rows(examples, "example", ["label"], lo, hi)
    # the fitted counts feed the vocabulary size, the class table and the
    # weights; they are written once to the shared checkpoint folder
    counts = grams.groupBy("label", "gram").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    vocab_size = counts.select("gram").distinct().count()
    totals = counts.groupBy("label").agg(F.sum("c").alias("t"))
    per_label = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_examples"))
    everything = Window.partitionBy()
    classes = (per_label.join(totals, "label", "left")
               .select("label", "n_examples",
                       F.log(F.col("n_examples") / F.sum("n_examples").over(everything)).alias("log_prior"),
                       F.log((F.coalesce("t", F.lit(0)) + alpha * vocab_size) / alpha).alias("log_norm")))
    weights = counts.select("label", "gram", "c",
                            F.log((F.col("c") + alpha) / alpha).alias("weight"))
    return NaiveBayesModel(weights=weights, classes=classes.checkpoint(), alpha=alpha)


def predict_value_labels(values: DataFrame, model: NaiveBayesModel,
                         lo: int = 3, hi: int = 7, column: str = "value") -> DataFrame:
    """Most probable label of each distinct non-NULL value: ``(value, label)``.

    Every label is scored; ties (scores equal to 9 decimals) go to the
    smallest label; a value with no known gram gets the largest prior.
    """
    shared_dir(values.sparkSession)
    distinct_values = (values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
                       .select("value", F.unhex(F.md5("value")).alias("value_key")).checkpoint())

    classes = model.classes.select("label", "log_prior", "log_norm").collect()
    if not classes:
        raise ValueError("the model has no labels")

    # one row per gram with a weight for each label, so that a value's sums are one row as well
    weights = [f"w{i}" for i in range(len(classes))]
    looked_up = broadcast_if_small(model.weights.groupBy("gram").agg(*[
        F.sum(F.when(F.col("label").eqNullSafe(c["label"]), F.col("weight"))).alias(w)
        for w, c in zip(weights, classes)]), BROADCAST_GRAMS)
    # a task holds the sums of all its values at once
    tasks = max(values.sparkSession.sparkContext.defaultParallelism, ceil(distinct_values.count() / TASK_VALUES))
    dealt = distinct_values.repartition(tasks, "value_key")
    sums = (ngram_rows(dealt, "value", ["value_key"], lo, hi).join(looked_up, "gram")
            .groupBy("value_key").agg(F.count(F.lit(1)).alias("known"), *[F.sum(w).alias(w) for w in weights]))

    # a label that shares no gram with the value has weight 0
    known = F.coalesce("known", F.lit(0))
    scored = F.array(*[F.struct(
        F.round(-(F.lit(c["log_prior"]) + F.coalesce(w, F.lit(0.0)) - F.lit(c["log_norm"]) * known), 9).alias("neg"),
        F.lit(c["label"]).cast("string").alias("label")) for w, c in zip(weights, classes)])
    return dealt.join(sums, "value_key", "left").select("value", F.array_min(scored)["label"].alias("label"))


def holdout_accuracy(examples: DataFrame, folds: int = 5, alpha: float = 1.0) -> DataFrame:
    """Train on examples with ``example_id % folds != 0``, predict the rest
    (non-empty ones) and report accuracy per label and overall (``_all``)."""
    train = examples.where(F.col("example_id") % folds != 0)
    test = examples.where((F.col("example_id") % folds == 0) & (F.col("example") != ""))
    model = train_value_classifier(train, alpha)
    predicted = predict_value_labels(test.select(F.col("example").alias("value")), model)
    judged = (test.join(predicted.withColumnRenamed("label", "predicted"),
                        test["example"] == predicted["value"], "left")
              .select("label", (F.col("predicted") == F.col("label")).alias("ok")))
    per_label = judged.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(F.when(F.col("ok"), 1).otherwise(0)).cast("bigint").alias("n_correct"))
    overall = judged.agg(
        F.lit("_all").alias("label"), F.count(F.lit(1)).alias("n_test"),
        F.sum(F.when(F.col("ok"), 1).otherwise(0)).cast("bigint").alias("n_correct"))
    return (per_label.unionByName(overall)
            .select("label", "n_test", "n_correct",
                    (F.col("n_correct") / F.col("n_test")).alias("accuracy")))

