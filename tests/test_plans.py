"""Plan properties: no Python evaluation, pruned scans, partial top-k."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from cellscope import lake
from cellscope.operators.corpus import stage_cells
from cellscope.operators.profile import value_frequencies_from_rows
from cellscope.plans.joins import join_on_heavy_key

BATCH_QUERIES = [
    "value_frequencies", "column_completeness", "frequent_values", "profile_basic", "cell_types",
    "integer_stats", "datetime_ranges", "shortest_longest_text", "infer_column_types", "dataset_summary",
    "duplicate_datasets", "approx_distinct_counts", "approx_frequent_values", "label_values",
    "predict_value_labels", "dominant_labels", "latest_request_versions", "monthly_request_counts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, lake_tiny, name):
    plan = _plan(getattr(lake, name)(spark, lake_tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["frequent_values", "shortest_longest_text", "alphabetical_text_extremes"])
def test_top_k_is_limited_before_the_shuffle(spark, lake_tiny, name):
    plan = getattr(lake, name)(spark, lake_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, lake_tiny):
    df = lake.count_requests_by_borough(spark, lake_tiny)
    explained = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<complaint_type:string,borough:string>" in explained or \
        "struct<borough:string,complaint_type:string>" in explained
    assert "EqualTo(complaint_type,NOISE - HOUSEHOLD)" in explained


@pytest.mark.parametrize("name", ["value_frequencies", "column_completeness", "approx_frequent_values"])
def test_rows_are_scanned_once(spark, lake_tiny, name):
    df = getattr(lake, name)(spark, lake_tiny)
    df.collect()
    ran = _plan(df).split("== Initial Plan ==")[0]
    assert ran.count("dataset_rows.parquet") == 1


def test_value_counts_are_shuffled_and_read_once(spark):
    rows = spark.createDataFrame([("d", 1, ["x", None]), ("d", 1, ["x"]), ("d", 2, ["x", "y", "beyond"]), ("none", 1, ["x"])],
                                 "dataset_id string, row_no bigint, fields array<string>")
    columns = spark.createDataFrame([("d", 0, "a"), ("d", 1, "b"), ("e", 0, "c")],
                                    "dataset_id string, column_index int, column_name string")
    freq = value_frequencies_from_rows(rows, F.broadcast(columns))
    assert sorted(map(str, freq.collect())) == sorted(map(str, spark.createDataFrame(
        [("d", 0, "a", "x", 3), ("d", 1, "b", "y", 1), ("d", 1, "b", None, 2)], freq.schema).collect()))
    ran = _plan(freq).split("== Initial Plan ==")[0]
    shuffled = [line for line in ran.splitlines() if "Exchange hashpartitioning" in line and "value#" in line]
    assert len(shuffled) == 1 and "ReusedExchange" not in ran


def test_prediction_shuffles_no_grams(spark, lake_tiny):
    df = lake.predict_value_labels(spark, lake_tiny)
    df.collect()
    exchanges = [line for line in _plan(df).split("== Initial Plan ==")[0].splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert not [line for line in exchanges if "label" in line or "word_key" in line]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_heavy_keys_are_joined_in_place(spark, how):
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    side = spark.range(0, 70_000, 2).select(F.col("id").alias("k"), F.concat(F.lit("v"), "id").alias("v"))
    want = sorted(rows.join(side, "k", how).collect(), key=str)
    assert sorted(join_on_heavy_key(rows, side, "k", how, byte_limit=0).collect(), key=str) == want
    assert sorted(join_on_heavy_key(rows, side, "k", how).collect(), key=str) == want


def test_large_datasets_are_written_by_several_tasks(spark, tmp_path):
    cells = spark.range(300_000).select(
        F.when(F.col("id") % 100 == 0, F.concat(F.lit("small-"), F.col("id") % 700)).otherwise("large").alias("dataset_id"),
        F.col("id").alias("row_no"), F.lit(0).alias("column_index"), F.lit("c").alias("column_name"),
        F.sha2(F.col("id").cast("string"), 256).alias("value"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        assert stage_cells(cells, str(tmp_path / "cells")).count() == 300_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = {p.name: len(list(p.glob("*.parquet"))) for p in (tmp_path / "cells").glob("dataset_id=*")}
    small = [n for name, n in written.items() if "small" in name]
    # only those dealt to the same partition as the large one may be cut with it
    assert written["dataset_id=large"] > 1 and len(small) == 7 and sum(n == 1 for n in small) > 3
