"""Values at the edges of the rules: line separators, zero totals, missing names, long chains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellscope.functions.cell_types import with_cell_types
from cellscope.functions.text import is_blank
from cellscope.operators import classifier, corpus, fuzzy, profile, semantic
from cellscope.plans.graph import connected_components
from cellscope.sources import labelling
from cellscope.streaming import jobs


@pytest.mark.parametrize("value, blank", [
    (" \t\r\n", True), ("", True), (None, True), ("\u0085", False), (" ", False), (" ", False)])
def test_only_plain_white_space_is_blank(spark, value, blank):
    row = spark.createDataFrame([(value,)], "v string").select(is_blank(F.col("v"))).first()
    assert row[0] is blank


def test_date_followed_by_line_separator_is_text(spark):
    values = spark.createDataFrame([("2019-01-02 03:04:05",), ("2019-01-02 03:04:05\u0085",)], "value string")
    types = [r["cell_type"] for r in with_cell_types(values).orderBy("value").collect()]
    assert types == ["DATE/TIME", "TEXT"]


@pytest.mark.parametrize("value", ["7\r", "7\n", "7\u0085"])
def test_padded_numbers_are_strings(spark, value):
    freq = spark.createDataFrame([("d", 0, "c", value, 1)],
                                 "dataset_id string, column_index int, column_name string, value string, n bigint")
    columns = freq.select("dataset_id", "column_index", "column_name")
    assert profile.infer_column_types(freq, columns).first()["inferred_type"] == "string"


def test_dominant_label_of_zero_counts(spark):
    counts = spark.createDataFrame([("c", "a", 0), ("c", "b", 0)], "col string, semantic_type string, count bigint")
    assert semantic.dominant_labels(counts, ["col"]).first()["labels"] == ["a"]


@pytest.mark.parametrize("name", ["", None, " ", "Unheard of"])
def test_missing_column_type_fails(spark, tmp_path, name):
    gold = spark.createDataFrame([("d.c", name, None, "")],
                                 "column_key string, column_type string, type2 string, type3 string")
    gold.write.parquet(str(tmp_path / "gold"))
    with pytest.raises(Exception, match="unknown label name"):
        labelling.load_ground_truth(spark.read.parquet(str(tmp_path / "gold"))).collect()


def test_value_without_readable_count_stays_in_its_cluster(spark):
    freq = spark.createDataFrame([("d", "c", "smith", 4), ("d", "c", "smyth", None)],
                                 "dataset_id string, column_name string, value string, n bigint")
    rows = fuzzy.fuzzy_value_clusters(freq).collect()
    assert {(r.value, r.canonical, r.cluster_size, r.cluster_n) for r in rows} == {
        ("smith", "smith", 2, 4), ("smyth", "smith", 2, 4)}


def test_spelling_variants_meet_in_one_exchange_of_hashes(spark):
    names = [("d", "c", v, 1) for v in ("smith", "smyth", "smithh", "smth", "jones")]
    others = [("d", "other", "smith", 1), (None, "c", "smith", 1), (None, "c", "smyth", 1)]
    values = fuzzy.column_values(spark.createDataFrame(
        names + others, "dataset_id string, column_name string, value string, n bigint"))
    edges = fuzzy.spelling_variant_edges(values)
    value = {r.id: (r.column_name, r.value) for r in values.collect()}
    linked = {frozenset((value[r.a], value[r.b])) for r in edges.collect()}
    near = [("smith", "smyth"), ("smith", "smithh"), ("smith", "smth"), ("smyth", "smth")]
    assert linked == {frozenset((("c", a), ("c", b))) for a, b in near}
    plan = edges._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_staged_ids_keep_leading_zeros(spark, tmp_path):
    cells = spark.createDataFrame([("0012", 1, 0, "c", "x")], "dataset_id string, row_no bigint, "
                                  "column_index int, column_name string, value string")
    assert corpus.stage_cells(cells, str(tmp_path / "cells")).first()["dataset_id"] == "0012"


def test_newest_streaming_result_may_be_empty(spark, tmp_path):
    write = jobs._versioned_writer(str(tmp_path / "out"))
    write(spark.range(3), 0)
    write(spark.range(0), 1)
    assert jobs.current_result(spark, str(tmp_path / "out")).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert [r.component for r in connected_components(chain).select("component").distinct().collect()] == [0]
    few = connected_components(chain.where("src % 10 < 7")).groupBy("component").count()
    assert {r["count"] for r in few.collect()} == {8}


def test_rows_without_fields_have_missing_cells(spark):
    rows = spark.createDataFrame([("d", 1, ["x"]), ("d", 2, []), ("d", 3, None), ("d", 4, [None, " ", "extra"])],
                                 "dataset_id string, row_no bigint, fields array<string>")
    columns = spark.createDataFrame([("d", 0, "a"), ("d", 1, "b"), ("e", 0, "c")],
                                    "dataset_id string, column_index int, column_name string")
    freq = {(r.column_index, r.value, r.n) for r in profile.value_frequencies_from_rows(rows, columns).collect()}
    assert freq == {(0, "x", 1), (0, None, 3), (1, " ", 1), (1, None, 3)}
    full = {(r.column_name, r.n_rows, r.n_empty) for r in profile.column_completeness_from_rows(rows, columns).collect()}
    assert full == {("a", 4, 3), ("b", 4, 4), ("c", 0, 0)}


def test_model_labels_very_long_and_unknown_values(spark):
    examples = spark.createDataFrame([(1, "street", "Main Street"), (2, "street", "Elm Street"), (3, "color", "red")],
                                     "example_id bigint, label string, example string")
    model = classifier.train_value_classifier(examples)
    texts = {"street " * 4000: "street", "r" * 25_000 + "red": "color", "#": "street", " ": "street", "RED": "color"}
    values = spark.createDataFrame([(t,) for t in [*texts, None]], "value string")
    assert {r.value: r.label for r in classifier.predict_value_labels(values, model).collect()} == texts
