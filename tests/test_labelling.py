"""Labelling cascade, fuzzy lookup and naive Bayes on hand-made inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cellscope.functions.text import char_ngrams
from cellscope.operators import classifier, fuzzy, semantic

DICTIONARY = [("borough", "BROOKLYN"), ("borough", "QUEENS"),
              ("color", "RED"), ("color", "BLUE"), ("color", "BLACK")]

CASCADE = [
    ("(212) 555-0100", "phone_number"), ("2125550100 ext 4", "phone_number"),
    ("10001", "zip_code"), ("10001-1234", "zip_code"),
    ("(40.7, -73.9)", "lat_lon_cord"),
    ("(91.0, 0.0)", None), ("at (40.7, -73.9)", None),
    ("EXAMPLE.ORG", "website"), ("see http://a.example now", "website"), ("3.14", "website"),
    ("-", "other"),
    ("PARK ACADEMY INC", "park_playground"), ("PRINCE", "business_name"),
    ("BROKLYN", "borough"),
    ("BLK", "color"), ("RAT", "color"), ("red", "color"), ("REEEED", "color"),
    ("blue", None), ("REEEEED", None), ("Brooklyn", None), ("KUEENS", None),
    ("3.1", None), ("10001\n", None),
]


def _dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "label string, term string")


def test_cascade_without_model(spark):
    freq = spark.createDataFrame([("c", v, 1) for v, _ in CASCADE] + [("c", None, 2)],
                                 "column_name string, value string, n bigint")
    out = semantic.label_values(freq, _dictionary(spark), None)
    got = {r.value: (r.semantic_type, r.stage) for r in out.collect()}
    for value, expected in CASCADE:
        assert got[value][0] == expected, value
    assert got[None] == ("other", "missing")


def test_dictionary_tie_and_repeated_rows(spark):
    d = spark.createDataFrame([("a", "BAND"), ("b", "BEND")], "label string, term string")
    freq = spark.createDataFrame([("c", "BOND", 1), ("c", "RED", 5), ("c", "RED", 5)],
                                 "column_name string, value string, n bigint")
    nearest = {r.value: r.label for r in fuzzy.nearest_terms(freq, d).collect()}
    assert nearest["BOND"] == "a"
    labelled = semantic.label_values(freq, _dictionary(spark).unionByName(d), None)
    hist = semantic.semantic_type_counts(labelled, ["column_name"])
    assert {r.semantic_type: r["count"] for r in hist.collect()}["color"] == 10


def test_phonetic_candidates_keep_unmatched(spark):
    values = spark.createDataFrame([("BROKLYN",), ("ZZZ",), (None,)], "value string")
    rows = fuzzy.phonetic_candidates(values, _dictionary(spark)).collect()
    by_value = {}
    for r in rows:
        by_value.setdefault(r.value, []).append(r)
    assert None not in by_value
    assert [(r.term, r.distance) for r in by_value["BROKLYN"]] == [("BROOKLYN", 1)]
    assert [(r.term, r.label, r.distance) for r in by_value["ZZZ"]] == [(None, None, None)]


def test_char_ngrams(spark):
    df = spark.createDataFrame([("Red",), ("a",), ("",), ("  ",)], "v string")
    got = [sorted(r.g) for r in df.select(char_ngrams(F.col("v")).alias("g")).collect()]
    assert got[0] == sorted([" re", "red", "ed ", " red", "red ", " red "])
    assert got[1] == [" a "]
    assert got[2] == [] and got[3] == []


def test_naive_bayes_worked_example(spark):
    examples = spark.createDataFrame([(1, "x", "a"), (2, "x", "a"), (3, "x", "a"), (4, "y", "b")],
                                     "example_id bigint, label string, example string")
    model = classifier.train_value_classifier(examples)
    classes = {r.label: r for r in model.classes.collect()}
    assert math.isclose(math.exp(classes["x"].log_prior), 0.75)
    values = spark.createDataFrame([("a",), ("b",), ("q",)], "value string")
    got = dict(classifier.predict_value_labels(values, model).collect())
    assert got == {"a": "x", "b": "y", "q": "x"}
    # exp(score) for value b: x gives 3/4 * 1/5, y gives 1/4 * 2/3
    weights = {(r.label, r.gram): r.weight for r in model.weights.collect()}
    score_x = math.log(0.75) + 0.0 - classes["x"].log_norm
    score_y = math.log(0.25) + weights[("y", " b ")] - classes["y"].log_norm
    assert math.isclose(math.exp(score_x), 0.15) and math.isclose(math.exp(score_y), 1 / 6)


def test_encode_labels(spark):
    examples = spark.createDataFrame([(1, "zip_code", "1"), (2, "city", "x")],
                                     "example_id bigint, label string, example string")
    got = [tuple(r) for r in classifier.encode_labels(examples).orderBy("label_id").collect()]
    assert got == [("city", 0), ("other", 1), ("zip_code", 2)]


@pytest.mark.parametrize("counts,kept", [
    ([100], 1), ([80, 20], 1), ([65, 35], 1), ([60, 40], 2), ([50, 45, 5], 2), ([40, 30, 20, 10], 3),
])
def test_dominant_labels_gap_rule(spark, counts, kept):
    hist = spark.createDataFrame([("c", f"l{i}", n) for i, n in enumerate(counts)],
                                 "column_name string, semantic_type string, count bigint")
    labels = semantic.dominant_labels(hist, ["column_name"]).first().labels
    assert labels == [f"l{i}" for i in range(kept)]


def test_cascade_preserves_counts(spark, lake_odd):
    from cellscope import lake
    total = lake.load_value_counts(spark, lake_odd).where(F.col("n").isNotNull()).agg(F.sum("n")).first()[0]
    hist_total = lake.label_columns(spark, lake_odd).agg(F.sum("count")).first()[0]
    assert total == hist_total
    labelled = lake.label_values(spark, lake_odd)
    assert labelled.where(F.col("semantic_type").isNull()).count() == 0


def test_detectors_and_missing_token(spark):
    from cellscope.functions import rules
    df = spark.createDataFrame([("(212) 555-0100",), ("10001-1234",), ("(40.7, -73.9)",), ("a.example.org",),
                                ("x",)], "value string")
    got = [tuple(r) for r in df.select(rules.detect_phone(F.col("value")), rules.detect_zip(F.col("value")),
                                       rules.detect_lat_lon(F.col("value")),
                                       rules.detect_website(F.col("value"))).collect()]
    assert got == [(True, False, False, False), (False, True, False, False), (False, False, True, False),
                   (False, False, False, True), (False, False, False, False)]
    freq = spark.createDataFrame([("c", None, 2), ("c", "RED", 1)], "column_name string, value string, n bigint")
    filled = semantic.fill_missing_values(freq)
    assert sorted(r.value for r in filled.collect()) == ["RED", "null"]
    labelled = {r.value: r.stage for r in semantic.label_values(filled, _dictionary(spark), None).collect()}
    assert labelled["null"] != "missing"


def test_scoring_tasks_hold_few_values(spark, monkeypatch):
    # made-up examples and values for the test
    examples = spark.createDataFrame([(1, "street", "Main Street"), (2, "color", "red"), (3, "color", "dark red")],
                                     "example_id bigint, label string, example string")
    model = classifier.train_value_classifier(examples)
    values = spark.range(40).select(F.concat(F.when(F.col("id") % 2 == 0, "street ").otherwise("red "), "id").alias("value"))
    monkeypatch.setattr(classifier, "TASK_VALUES", 2)
    labels = classifier.predict_value_labels(values, model)
    assert {r.value.split()[0]: r.label for r in labels.collect()} == {"street": "street", "red": "color"}
    assert labels.select(F.spark_partition_id().alias("p")).distinct().count() > 10
