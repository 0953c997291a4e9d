"""Raw-file readers and writers: round trips through a fresh folder."""

from __future__ import annotations

import gzip
import json
import random

import pytest

from cellscope import lake as lake_queries
from cellscope.plans import jobs


def _write_gz(path, text, encoding="utf-8"):
    with gzip.open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_quoted_fields_and_line_breaks(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    text = ('"name"\t"note"\n"a ""b""\tc"\t"one\r\n\n two\\"\n\n\t""\n"caf\u00e9"\tbare\n"' + 'x""' * 20_000 + '"\t"\n"\n')
    _write_gz(folder / "abcd-0001.tsv.gz", text, "latin-1")
    _write_gz(folder / "abcd-0002.tsv.gz", "k\n1\n")
    listed = spark.createDataFrame([(" abcd-0001\r",), ("abcd-0001",), ("gone-0001",)], "dataset_id string")
    want = [(1, ('a "b"\tc', "one\r\n\n two\\")), (2, (None, "")), (3, ("caf\u00e9", "bare")), (4, ('x"' * 20_000, "\n"))]
    out = str(tmp_path / "lake")
    for _ in range(2):  # the second run replaces the first
        rows = jobs.ingest_datasets(spark, str(folder), out, listed)
        assert sorted((r.row_no, tuple(r.fields)) for r in rows.collect()) == want
    missing = spark.read.parquet(f"{out}/missing_datasets.parquet").select("dataset_id").distinct().collect()
    assert [r[0] for r in missing] == ["gone-0001"]
    assert {(r.column_index, r.n_rows) for r in lake_queries.column_completeness(spark, out).collect()} == {(0, 4), (1, 4)}


def test_labels_document(spark, tmp_path):
    rows = [("d", "a.b", ["x", "y"]), ("d", "A.B", ["z"]), ("d", ' "\u00e9\\', ["x"])]
    path = tmp_path / "labels"
    for part in (rows, rows[:2]):
        frame = spark.createDataFrame(part, "dataset_id string, column_name string, labels array<string>")
        got = jobs.write_labels_document(frame, str(path), partitions=3).collect()
        want = {f"{d}.{c}": labels for d, c, labels in part}
        assert {r.column_name: r.labels for r in got} == want and len(got) == len(part)
        newest = max(path.glob("version=*"))
        assert json.loads("".join(p.read_text() for p in sorted(newest.glob("part-*")))) == want


def test_masked_datasets(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a", 1, ["Ann", " x"]), ("a", 2, [None, ""]), ("a", 3, ["", None]), ("a", 4, ["Bob"]), ("b", 1, ["Ann"]), ("c", 1, ["q"])],
        "dataset_id string, row_no bigint, fields array<string>")
    columns = spark.createDataFrame([("a", 0, "who"), ("a", 1, "what"), ("b", 0, "who")],
                                    "dataset_id string, column_index int, column_name string")
    labels = spark.createDataFrame([("a", 0, ["other", "person_name"]), ("a", 1, ["other"]), ("b", 0, ["city"])],
                                   "dataset_id string, column_index int, labels array<string>")
    got = jobs.publish_masked(rows, columns, labels, str(tmp_path / "out")).collect()
    assert sorted((r.dataset_id, r.row_no, r.fields) for r in got) == [
        ("a", 1, ["***", " x"]), ("a", 2, [None, ""]), ("a", 3, ["***", None]), ("b", 1, ["Ann"])]
    aside = spark.read.parquet(str(tmp_path / "out/ragged")).collect()
    assert sorted((r.dataset_id, r.row_no) for r in aside) == [("a", 4), ("c", 1)]


def test_json_document_round_trip(spark, tmp_path):
    from cellscope.plans.jobs import read_json_document_lines, write_json_document
    rows = spark.createDataFrame([(f"d.c{i:03d}", [f"l{i % 3}"]) for i in range(40)],
                                 "column_name string, manual_labels array<string>")
    path = str(tmp_path / "doc")
    write_json_document(rows, path, "actual_types", "column_name", partitions=4)
    lines = read_json_document_lines(spark, path).orderBy("file", "row").collect()
    doc = json.loads("".join(r.line for r in lines))
    assert list(doc) == ["actual_types"]
    assert [e["column_name"] for e in doc["actual_types"]] == [f"d.c{i:03d}" for i in range(40)]


def test_label_job_writes_reports_and_catalog(spark, lake_tiny):
    from cellscope import lake as q
    hist = q.label_columns(spark, lake_tiny)
    catalog = q.merge_semantic_reports(spark, lake_tiny)
    expected = {f"{r.dataset_id}.{r.column_name}" for r in hist.select("dataset_id", "column_name").distinct().collect()}
    got = {r.column_name: r.semantic_types for r in catalog.collect()}
    assert set(got) == expected
    for types in got.values():
        assert [t.semantic_type for t in types] == sorted(t.semantic_type for t in types)


def records_by_hand(text):
    """The records of a text, read character by character."""
    records, fields, value, state = [], [], "", "start"

    def field():
        return value if state != "start" else None

    for c in text + "\n":
        if state == "quoted":
            state, value = ("closed", value) if c == '"' else ("quoted", value + c)
        elif state == "closed" and c == '"':
            state, value = "quoted", value + c
        elif c in "\t\n":
            fields.append(field())
            if c == "\n":
                if fields != [None]:
                    records.append(fields)
                fields = []
            value, state = "", "start"
        elif state == "start" and c == '"':
            state = "quoted"
        else:
            state, value = "plain", value + c
    return records


def test_reading_again_leaves_no_old_rows(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    for text, want in (("k\n1\n2\n", ["1", "2"]), ("k\n", []), ("k\n3\n", ["3"])):
        (raw / "abcd-0001.tsv").write_text(text)
        (raw / "abcd-0002.tsv").write_text("k\nsame\n")
        rows = jobs.ingest_datasets(spark, str(raw), str(tmp_path / "lake"))
        assert sorted(r.fields[0] for r in rows.collect()) == want + ["same"]
