"""Streaming jobs: results after a stop and a resume equal the batch answer."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cellscope.operators import service
from cellscope.sources.lake import SERVICE_REQUEST_COLUMNS
from cellscope.streaming import jobs

SCHEMA = ", ".join(f"{c} {'bigint' if c == 'request_id' else 'timestamp_ntz' if c == 'loaded_at' else 'string'}"
                   for c in SERVICE_REQUEST_COLUMNS)


def _request(rid, created, closed, borough, complaint, loaded_day):
    # made-up export rows for the test
    row = {c: None for c in SERVICE_REQUEST_COLUMNS}
    row.update(request_id=rid, created_date=created, closed_date=closed, borough=borough,
               complaint_type=complaint, agency="DX", status="Open" if closed is None else "Closed",
               loaded_at=datetime.datetime(2020, 1, 1) + datetime.timedelta(days=loaded_day))
    return tuple(row[c] for c in SERVICE_REQUEST_COLUMNS)


BATCH_1 = [
    _request(1, "01/02/2020 08:10:00", None, "north ", "Noise", 1),
    _request(2, "01/02/2020 08:20:00", None, "NORTH", "noise ", 1),
    _request(3, "01/02/2020 09:00:00", "01/02/2020 10:00:00", "SOUTH", "Heat", 1),
    _request(3, "01/02/2020 09:00:00", "01/02/2020 10:00:00", "SOUTH", "Heat", 1),
    _request(4, "bad", None, None, "Heat", 1),
]
BATCH_2 = [
    _request(1, "01/02/2020 08:10:00", "01/05/2020 08:00:00", "NORTH", "Noise", 5),
    _request(2, "01/02/2020 08:20:00", "stale", "NORTH", "Noise", 0),
    _request(5, "01/03/2020 23:59:59", None, "SOUTH", "Heat", 6),
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)


def test_open_requests_resume(spark, tmp_path):
    landing, checkpoint, out = (str(tmp_path / x) for x in ("landing", "ckpt", "out"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, BATCH_1, f"{landing}/a")
    jobs.run_open_requests_by_borough(spark, f"{landing}/*", schema, checkpoint, out)
    first = {r.borough: r.n_open for r in jobs.open_counts(jobs.current_result(spark, out)).collect()}
    assert first == {"NORTH": 2, None: 1}
    _land(spark, BATCH_2, f"{landing}/b")
    jobs.run_open_requests_by_borough(spark, f"{landing}/*", schema, checkpoint, out)
    got = {r.borough: r.n_open for r in jobs.open_counts(jobs.current_result(spark, out)).collect()}
    everything = spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMA)
    expected = {r.borough: r.n_open for r in
                service.open_requests_by_borough(service.latest_versions(everything)).collect()}
    assert got == expected == {"NORTH": 1, "SOUTH": 1, None: 1}


def test_complaint_windows_resume(spark, tmp_path):
    landing, checkpoint, out = (str(tmp_path / x) for x in ("landing", "ckpt", "out"))
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, BATCH_1, f"{landing}/a")
    jobs.run_complaint_windows(spark, f"{landing}/*", schema, checkpoint, out)
    _land(spark, BATCH_2, f"{landing}/b")
    jobs.run_complaint_windows(spark, f"{landing}/*", schema, checkpoint, out)
    got = sorted((r.window_start.strftime("%Y-%m-%d %H:%M"), r.complaint_type, r.n)
                 for r in jobs.current_result(spark, out).collect())
    assert got == [("2020-01-02 08:00", "NOISE", 2), ("2020-01-02 09:00", "HEAT", 1),
                   ("2020-01-03 23:00", "HEAT", 1)]


def test_completeness_stream_matches_batch(spark, tmp_path, lake_tiny):
    from cellscope import lake
    from cellscope.sources.lake import Lake
    lk = Lake(spark, lake_tiny)
    rows = lk.dataset_rows()
    landing, checkpoint, out = (str(tmp_path / x) for x in ("landing", "ckpt", "out"))
    rows.where(F.col("row_no") % 2 == 0).write.parquet(f"{landing}/a")
    jobs.run_column_completeness(spark, f"{landing}/*", rows.schema, lk.dataset_columns(), checkpoint, out)
    rows.where(F.col("row_no") % 2 == 1).write.parquet(f"{landing}/b")
    jobs.run_column_completeness(spark, f"{landing}/*", rows.schema, lk.dataset_columns(), checkpoint, out)
    got = sorted(tuple(r) for r in jobs.current_result(spark, out).select(
        "dataset_id", "column_index", "column_name", "n_rows", "n_empty", "n_non_empty").collect())
    expected = sorted(tuple(r) for r in lake.column_completeness(spark, lake_tiny)
                      .where(F.col("n_rows") > 0).collect())
    assert got == expected


def test_open_requests_do_not_depend_on_batches(spark, tmp_path):
    # versions of request 1 with equal load times, in an order that only the other columns decide
    tied = [_request(1, "01/02/2020 08:10:00", None, "SOUTH", complaint, 5) for complaint in ("Heat", "Noise", None)]
    tied[1] = _request(1, "01/02/2020 08:10:00", "01/03/2020 08:00:00", "SOUTH", "Noise", 5)
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, row in enumerate([*BATCH_1, *tied, *BATCH_2]):
        _land(spark, [row], str(tmp_path / f"landing/{i:02d}"))
    counts, batches = [], []
    for limit in (None, 4):
        checkpoint, out = str(tmp_path / f"ckpt-{limit}"), str(tmp_path / f"out-{limit}")
        query = jobs.run_open_requests_by_borough(spark, str(tmp_path / "landing/*"), schema, checkpoint, out, limit)
        batches.append(len([p for p in query.recentProgress if p["numInputRows"]]))
        counts.append({r.borough: r.n_open for r in jobs.open_counts(jobs.current_result(spark, out)).collect()})
    everything = spark.createDataFrame([*BATCH_1, *tied, *BATCH_2], SCHEMA)
    expected = {r.borough: r.n_open for r in
                service.open_requests_by_borough(service.latest_versions(everything)).collect()}
    assert counts == [expected, expected]
    assert batches == [1, 3]  # small files that have landed together are one batch


def _batches(query):
    return len([p for p in query.recentProgress if p["numInputRows"]])


def test_complaint_windows_take_small_files_together(spark, tmp_path):
    for i, row in enumerate(BATCH_1):
        _land(spark, [row], str(tmp_path / f"landing/{i}"))
    query = jobs.run_complaint_windows(spark, str(tmp_path / "landing/*"), spark.createDataFrame([], SCHEMA).schema,
                                       str(tmp_path / "ckpt"), str(tmp_path / "out"))
    assert _batches(query) == 1
    assert {(r.complaint_type, r.n) for r in jobs.current_result(spark, str(tmp_path / "out")).collect()} == {
        ("NOISE", 2), ("HEAT", 1)}


def test_completeness_takes_small_files_together(spark, tmp_path):
    rows = spark.createDataFrame([("d", i, ["x", " "]) for i in range(4)],
                                 "dataset_id string, row_no bigint, fields array<string>")
    columns = spark.createDataFrame([("d", 0, "a"), ("d", 1, "b")],
                                    "dataset_id string, column_index int, column_name string")
    for i in range(4):
        rows.where(F.col("row_no") == i).write.parquet(str(tmp_path / f"landing/{i}"))
    query = jobs.run_column_completeness(spark, str(tmp_path / "landing/*"), rows.schema, columns,
                                         str(tmp_path / "ckpt"), str(tmp_path / "out"))
    assert _batches(query) == 1
    assert {(r.column_name, r.n_rows, r.n_empty) for r in
            jobs.current_result(spark, str(tmp_path / "out")).collect()} == {("a", 4, 0), ("b", 4, 4)}
