"""Stored summaries and the profile catalog, on small hand-made datasets."""

from __future__ import annotations

import json

import pytest

from cellscope.__main__ import main
from cellscope.operators.summaries import summarized_profiles
from cellscope.plans import catalog

ROWS = "dataset_id string, row_no long, fields array<string>"
COLUMNS = "dataset_id string, column_index int, column_name string"


def figures(profiles):
    return {(r.dataset_id, r.column_index): tuple(r)[3:] for r in profiles.collect()}


def test_deliveries_add_up_and_count_once(spark, tmp_path):
    columns = spark.createDataFrame([("a", 0, "x"), ("a", 1, "y"), ("b", 0, "z"), ("c", 0, "none")], COLUMNS)
    first = spark.createDataFrame([("a", 1, ["1", " "]), ("a", 2, ["3.0"]), ("a", 2, ["3.0"])], ROWS)
    second = spark.createDataFrame([("a", 3, ["9", "word"]), ("b", 1, ["", "beyond"]), ("b", 2, [None]), ("b", 3, None)], ROWS)
    path = str(tmp_path / "summaries")
    for delivery in (first, second, first, second.where("dataset_id = 'b'")):
        stored = catalog.update_summaries(delivery, path)
    # rows, empty cells, numbers, mean, standard deviation, distinct values, median
    mean, deviation = 4.0, (4 * 0 + 9 + 1 + 1 + 25) / 3
    assert figures(summarized_profiles(stored, columns)) == {
        ("a", 0): (4, 0, 4, mean, pytest.approx(deviation ** 0.5), 3, 3.0), ("a", 1): (4, 3, 0, None, None, 2, None),
        ("b", 0): (3, 3, 0, None, None, 1, None), ("c", 0): (0, 0, 0, None, None, 0, None)}


def test_an_interrupted_version_is_ignored(spark, tmp_path):
    columns = spark.createDataFrame([("a", 0, "x")], COLUMNS)
    path = tmp_path / "summaries"
    catalog.update_summaries(spark.createDataFrame([("a", 1, ["1"])], ROWS), str(path))
    (path / "version=99999999999999999999").mkdir()
    stored = catalog.update_summaries(spark.createDataFrame([("a", 2, ["2"])], ROWS), str(path))
    assert figures(summarized_profiles(stored, columns))["a", 0][:4] == (2, 0, 2, 1.5)


def test_raw_files_to_catalog(spark, tmp_path):
    raw, out = tmp_path / "raw", tmp_path / "out"
    raw.mkdir()
    (raw / "abcd-0001.tsv").write_text("n\tnote\n1\t6\" pipe\n2.5\t\n2020-01-02\tlong text\n")
    (raw / "abcd-0002.tsv").write_text("only\n")
    manifest = spark.createDataFrame([("abcd-0001\r",), ("abcd-0001",), ("gone-0000",), ("abcd-0002",)], "dataset_id string")
    for _ in range(2):
        rows = {r[:2]: r for r in catalog.profile_raw_files(spark, str(raw), str(out), manifest).collect()}
    assert sorted(rows) == [("abcd-0001", 0), ("abcd-0001", 1), ("abcd-0002", 0)]
    numbers, notes, empty = (rows[k] for k in sorted(rows))
    assert (numbers.integers["count"], numbers.reals.mean, numbers.dates.max_value) == (1, 2.5, "2020-01-02 00:00:00")
    assert notes.texts.shortest_values == ['6" pipe', "long text"] and notes.frequent_values == [None, '6" pipe', "long text"]
    assert (empty.n_non_empty, empty.frequent_values, empty.texts) == (0, [], None)
    assert {r[0] for r in spark.read.parquet(str(out / "lake/missing_datasets.parquet")).collect()} == {"gone-0000"}


def test_reports_with_other_fields_are_combined(spark, tmp_path):
    old, new = tmp_path / "old", tmp_path / "new"
    for folder, reports in ((old, [{"dataset_name": "a", "rows": 3}, {"dataset_name": "b", "types": [{"LONG": 1.5}]}]),
                            (new, [{"dataset_name": "a", "columns": [{"column_name": "é", "n_distinct": 2}]}])):
        folder.mkdir()
        (folder / "part.json").write_text("\n".join(map(json.dumps, reports)))
    version = catalog.merge_profile_reports(spark, [str(old), str(new)], str(tmp_path / "all"))
    text = "".join(r.value for r in spark.read.text(version).orderBy("_metadata.file_name").collect())
    assert json.loads(text) == {"datasets": [{"dataset_name": "a", "columns": [{"column_name": "é", "n_distinct": 2}]},
                                             {"dataset_name": "b", "types": [{"LONG": 1.5}]}]}
    assert [(r.dataset_id, r.column_name, r.n_distinct, r.texts) for r in catalog.read_catalog(spark, version).collect()] == [
        ("a", "é", 2, None)]


def test_command_profiles_raw_files(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "abcd-0001.tsv").write_text("k\n1\n")
    assert main(["profile-files", str(tmp_path / "raw"), str(tmp_path / "out")]) == 0
    newest = catalog.newest_version(spark, str(tmp_path / "out/catalog"))
    assert catalog.read_catalog(spark, newest).first().integers["count"] == 1
