"""Scoring predicted label sets against hand labels.

All inputs are one row per column (label sets hold at most three labels), so
every step is a grouped aggregate or an equi-join on the column key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.sources.labelling import LABEL_CODES

COLUMN = ["dataset_id", "column_name"]


def truth_label_sets(truth: DataFrame) -> DataFrame:
    """One label list per column; the row with the largest ``row_order`` wins."""
    last = (truth.groupBy(*COLUMN)
            .agg(F.max_by(F.struct("label1", "label2", "label3"), "row_order").alias("t")))
    labels = F.filter(F.array("t.label1", "t.label2", "t.label3"), lambda x: x.isNotNull())
    return last.select(*COLUMN, labels.alias("labels"))


def _with_prediction(truth_sets: DataFrame, predicted: DataFrame) -> DataFrame:
    pred = predicted.select(*COLUMN, F.col("labels").alias("predicted"))
    joined = truth_sets.select(*COLUMN, F.col("labels").alias("truth")).join(pred, COLUMN, "left")
    return joined.select(*COLUMN, "truth",
                         F.coalesce("predicted", F.array().cast("array<string>")).alias("predicted"),
                         F.col("predicted").isNotNull().alias("has_prediction"))


def label_overlap(predicted: DataFrame, truth_sets: DataFrame) -> DataFrame:
    """Per truth column: labels common to truth and prediction (truth order)."""
    j = _with_prediction(truth_sets, predicted)
    common = F.array_intersect("truth", "predicted")
    return j.select(*COLUMN, common.alias("common"), (F.size(common) > 0).alias("hit"))


def scored_columns(predicted: DataFrame, truth_sets: DataFrame) -> DataFrame:
    """Truth, prediction, common labels and hit per truth column."""
    j = _with_prediction(truth_sets, predicted)
    common = F.array_intersect("truth", "predicted")
    return j.select(*COLUMN, "truth", "predicted", common.alias("common"),
                    (F.size(common) > 0).alias("hit"))


def any_hit_accuracy(overlap: DataFrame) -> DataFrame:
    """Columns with a hit, all truth columns and the percentage (3 decimals)."""
    return overlap.agg(
        F.sum(F.when(F.col("hit"), 1).otherwise(0)).cast("bigint").alias("hits"),
        F.count(F.lit(1)).alias("total")
    ).select("hits", "total",
             F.when(F.col("total") > 0, F.round(F.col("hits") * 100.0 / F.col("total"), 3)).alias("percent"))


def label_precision_recall(predicted: DataFrame, truth_sets: DataFrame,
                           labels: list[str] = LABEL_CODES) -> DataFrame:
    """Precision and recall per label over the truth columns.

    Precision is 0.0 for a label never predicted; recall is NULL for a label
    absent from the truth.
    """
    j = _with_prediction(truth_sets, predicted)
    t = F.array_distinct("truth")
    p = F.array_distinct("predicted")
    exploded = j.select(t.alias("t"), p.alias("p")).select(
        "t", "p", F.explode(F.array_union("t", "p")).alias("label"))
    per_label = exploded.select(
        "label",
        F.array_contains("t", F.col("label")).alias("in_truth"),
        F.array_contains("p", F.col("label")).alias("in_pred"))
    counts = per_label.groupBy("label").agg(
        F.sum(F.when(F.col("in_truth") & F.col("in_pred"), 1).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(F.col("in_pred"), 1).otherwise(0)).cast("bigint").alias("predicted"),
        F.sum(F.when(F.col("in_truth"), 1).otherwise(0)).cast("bigint").alias("actual"))
    spark = truth_sets.sparkSession
    all_labels = spark.createDataFrame([(x,) for x in labels], "label string")
    out = all_labels.join(counts, "label", "left")
    tp = F.coalesce("tp", F.lit(0)).cast("bigint")
    pr = F.coalesce("predicted", F.lit(0)).cast("bigint")
    ac = F.coalesce("actual", F.lit(0)).cast("bigint")
    return out.select(
        "label", tp.alias("tp"), pr.alias("predicted"), ac.alias("actual"),
        F.when(pr > 0, F.round(tp / pr, 3)).otherwise(F.lit(0.0)).alias("precision"),
        F.when(ac > 0, F.round(tp / ac, 3)).alias("recall"))


def label_cardinality(predicted: DataFrame, truth_sets: DataFrame) -> DataFrame:
    """Columns per number of labels, for the truth and the predictions."""
    t = truth_sets.select(F.lit("truth").alias("source"), F.size("labels").cast("int").alias("n_labels"))
    p = predicted.select(F.lit("predicted").alias("source"), F.size("labels").cast("int").alias("n_labels"))
    return t.unionByName(p).groupBy("source", "n_labels").agg(F.count(F.lit(1)).alias("n_columns"))


def label_confusion(predicted: DataFrame, truth_sets: DataFrame) -> DataFrame:
    """Counts of (first truth label, first predicted label) pairs."""
    j = _with_prediction(truth_sets, predicted)
    return (j.select(F.get("truth", 0).alias("true_label"), F.get("predicted", 0).alias("predicted_label"))
            .groupBy("true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n_columns")))
