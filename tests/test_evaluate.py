"""Scoring predicted label sets against hand labels."""

from __future__ import annotations

import pytest

from cellscope import lake
from cellscope.operators import evaluate
from cellscope.sources.labelling import load_ground_truth


def _sets(spark, rows):
    return spark.createDataFrame([("d", c, labels) for c, labels in rows],
                                 "dataset_id string, column_name string, labels array<string>")


def test_metrics(spark):
    truth = _sets(spark, [("c1", ["city"]), ("c2", ["city", "borough"]), ("c3", ["color"])])
    pred = _sets(spark, [("c1", ["city", "borough"]), ("c2", ["borough"]), ("c3", ["other"])])
    acc = evaluate.any_hit_accuracy(evaluate.label_overlap(pred, truth)).first()
    assert (acc.hits, acc.total, acc.percent) == (2, 3, 66.667)
    pr = {r.label: (r.precision, r.recall) for r in evaluate.label_precision_recall(pred, truth).collect()}
    assert pr["city"] == (1.0, 0.5)
    assert pr["borough"] == (0.5, 1.0)
    assert pr["color"] == (0.0, 0.0)
    assert pr["other"] == (0.0, None)
    assert len(pr) == 23


def test_missing_prediction_is_a_miss(spark):
    truth = _sets(spark, [("c1", ["city"]), ("c2", ["color"])])
    pred = _sets(spark, [("c1", ["city"]), ("c9", ["city"])])
    rows = {r.column_name: r for r in evaluate.label_overlap(pred, truth).collect()}
    assert set(rows) == {"c1", "c2"}
    assert rows["c2"].common == [] and rows["c2"].hit is False


def test_unknown_label_name_fails(spark, tmp_path):
    # invented spreadsheet rows for the test
    path = str(tmp_path / "gold")
    spark.createDataFrame([("d.c", "Borough", None, None), ("d.e", "Not a label", None, None)],
                          "column_key string, column_type string, type2 string, type3 string"
                          ).coalesce(1).write.parquet(path)
    with pytest.raises(Exception, match="unknown label name"):
        load_ground_truth(spark.read.parquet(path)).collect()


def test_last_truth_row_wins(spark, tmp_path):
    path = str(tmp_path / "gold")
    spark.createDataFrame([("d.c", "Borough", "", None), ("d.x.y", "Street name", "City or town", None),
                           ("d.c", "City or town", None, None)],
                          "column_key string, column_type string, type2 string, type3 string"
                          ).coalesce(1).write.parquet(path)
    truth = load_ground_truth(spark.read.parquet(path))
    assert [r.row_order for r in truth.orderBy("row_order").collect()] == [1, 2, 3]
    sets = {r.column_name: r.labels for r in evaluate.truth_label_sets(truth).collect()}
    assert sets == {"c": ["city"], "x.y": ["street_name", "city"]}


def test_cardinality_and_confusion(spark):
    truth = _sets(spark, [("c1", ["city"]), ("c2", ["city", "borough"]), ("c3", ["color"])])
    pred = _sets(spark, [("c1", ["city", "borough"]), ("c2", ["borough"]), ("c9", ["other"])])
    assert {tuple(r) for r in evaluate.label_cardinality(pred, truth).collect()} == {
        ("truth", 1, 2), ("truth", 2, 1), ("predicted", 1, 2), ("predicted", 2, 1)}
    assert {tuple(r) for r in evaluate.label_confusion(pred, truth).collect()} == {
        ("city", "city", 1), ("city", "borough", 1), ("color", None, 1)}


def test_exported_truth_labels(spark, tmp_path):
    spark.createDataFrame([("d.c", "Borough", "", None), ("d.x.y", "Street name", "City or town", None)],
                          "column_key string, column_type string, type2 string, type3 string"
                          ).write.parquet(str(tmp_path / "gold_types.parquet"))
    rows = {r.column_name: r.manual_labels for r in lake.export_truth_labels(spark, str(tmp_path)).collect()}
    assert rows == {"d.c": ["borough"], "d.x.y": ["street_name", "city"]}
