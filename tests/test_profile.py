"""Profiling operators on the mixed column of the unit cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellscope.operators import profile

MIXED = ["7", "7", "-5", "3", "2.5", "2019-01-02", "12/31/2018", "zz", "zz", "apple", None, " "]


def _lake(spark):
    rows = spark.createDataFrame([("d1", i, [v]) for i, v in enumerate(MIXED)],
                                 "dataset_id string, row_no bigint, fields array<string>")
    cols = spark.createDataFrame([("d1", 0, "mixed")], "dataset_id string, column_index int, column_name string")
    return rows, cols


def test_type_counts_sum_to_non_empty(spark, lake_odd):
    from cellscope import lake
    counts = lake.type_counts(spark, lake_odd).groupBy("dataset_id", "column_index").agg(F.sum("count").alias("s"))
    comp = lake.column_completeness(spark, lake_odd)
    bad = comp.join(counts, ["dataset_id", "column_index"], "left").where(
        F.coalesce("s", F.lit(0)) != F.col("n_non_empty"))
    assert bad.count() == 0


@pytest.mark.parametrize("slots", [1, profile.TYPE_SLOTS])
def test_conforming_values_are_dropped_before_the_join(spark, monkeypatch, slots):
    monkeypatch.setattr(profile, "TYPE_SLOTS", slots)
    columns = {("d", 0, "mixed"): [("7", 3), ("8", 1), ("x", 2), ("2.5", 1), (None, 9), (" ", 9)],
               ("d", 1, "tie"): [("1", 2), ("y", 2)], ("d", 2, "pure"): [("a", 1), ("b", 1)], ("e", 0, "empty"): [(None, 4)]}
    freq = spark.createDataFrame([(*key, *v) for key, values in columns.items() for v in values],
                                 "dataset_id string, column_index int, column_name string, value string, n bigint")
    found = profile.nonconforming_values(profile.classify_cells(freq))
    assert {(r.column_name, r.value, r.n, r.cell_type, r.dominant_type) for r in found.collect()} == {
        ("mixed", "x", 2, "TEXT", "INTEGER (LONG)"), ("mixed", "2.5", 1, "REAL", "INTEGER (LONG)"),
        ("tie", "y", 2, "TEXT", "INTEGER (LONG)")}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
