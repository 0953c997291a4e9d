"""Service-request response times and upserts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cellscope import lake
from cellscope.operators import service

ROWS = [
    ("01/02/2019 08:00:00", "01/02/2019 11:30:00", "10001", "NORTH", "Noise", 3.5),
    ("01/02/2019 08:00:00", "01/02/2019 07:30:00", "10001", "NORTH", "Noise", -0.5),
    ("01/02/2019 08:00:00", None, "10001", "NORTH", "Heat", None),
    ("01/02/2019 08:00:00", "01/03/2019 08:00:00", None, "SOUTH", "Noise", 24.0),
    ("unknown", "01/03/2019 08:00:00", "10002", "SOUTH", "Heat", None),
    ("01/02/2019 08:00:00 PM", "01/03/2019 08:00:00", "10003", "SOUTH", "Heat", None),
]


def _requests(spark):
    return spark.createDataFrame([r[:5] for r in ROWS],
                                 "created_date string, closed_date string, incident_zip string, "
                                 "borough string, complaint_type string")


def test_hours(spark):
    got = [r.hours for r in service.response_hours(_requests(spark)).collect()]
    assert got == [r[5] for r in ROWS]


def test_means_and_counts(spark):
    timed = service.response_hours(_requests(spark))
    means = {r.incident_zip: r.mean_hours for r in service.mean_response_by_group(timed, "incident_zip").collect()}
    assert means == {"10001": 1.5, "10002": None, None: 24.0, "10003": None}
    cond = (F.col("borough") == "NORTH") & (F.col("complaint_type") == "Noise")
    assert service.count_requests(_requests(spark), cond).first().n == 2


def test_upsert_ignores_older_rows(spark):
    schema = "request_id bigint, closed_date string, loaded_at timestamp"
    day = lambda d: datetime.datetime(2020, 1, 1) + datetime.timedelta(days=d)
    a = spark.createDataFrame([(1, None, day(0)), (2, None, day(0))], schema)
    b = spark.createDataFrame([(1, "01/02/2020 00:00:00", day(2)), (2, "stale", day(-1))], schema)
    merged = {r.request_id: r.closed_date for r in service.merge_versions(a, b).collect()}
    assert merged == {1: "01/02/2020 00:00:00", 2: None}
    both_ways = {r.request_id: r.closed_date for r in service.merge_versions(b, a).collect()}
    assert both_ways == merged


def test_wall_clock_hours_ignore_session_time_zone(spark):
    # 02:30 does not exist in New York on 2019-03-10; the text is still a wall-clock time
    df = spark.createDataFrame([("03/10/2019 01:30:00", "03/10/2019 02:30:00")],
                               "created_date string, closed_date string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = service.response_hours(df).first().hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == 1.0


def test_load_times_are_timestamps(spark, lake_tiny):
    for query in (lake.latest_request_versions, lake.response_hours):
        assert dict(query(spark, lake_tiny).dtypes)["loaded_at"] == "timestamp"
