"""Cell typing and date normalization on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellscope.functions.cell_types import format_datetime, with_cell_types

CASES = [
    (None, "empty"), ("", "empty"), (" ", "empty"), ("\t", "empty"), ("\r\n", "empty"),
    ("007", "INTEGER (LONG)"), ("-5", "INTEGER (LONG)"), ("+3", "INTEGER (LONG)"),
    ("20190102", "INTEGER (LONG)"), ("3000000000", "INTEGER (LONG)"), (" 7 ", "INTEGER (LONG)"),
    ("1.0", "REAL"), ("1.", "REAL"), (".5", "REAL"), ("1e3", "REAL"),
    ("2019-01-02", "DATE/TIME"), ("01/02/2019 03:04:05 PM", "DATE/TIME"), ("JAN 5, 2019", "DATE/TIME"),
    ("2019-01-02T03:04:05.123+05:00", "DATE/TIME"), ("5-jan-2019", "DATE/TIME"),
    ("January 5, 2019", "DATE/TIME"), ("2019/1/2", "DATE/TIME"), ("1/2/2019 23:59:59", "DATE/TIME"),
    ("NaN", "TEXT"), ("inf", "TEXT"), ("1e999", "TEXT"), ("4F", "TEXT"), ("1d", "TEXT"),
    ("02/30/2019", "TEXT"), ("MAY", "TEXT"), ("1_000", "TEXT"), ("٣", "TEXT"),
    ("01/02/2019 13:04:05 PM", "TEXT"), ("1/2/2019 24:00:00", "TEXT"), ("2019-01-02 10:61:00", "TEXT"),
    (" 7", "TEXT"),
]


def test_cell_types(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    got = dict(with_cell_types(df).select("value", "cell_type").collect())
    for value, expected in CASES:
        assert got[value] == expected, value


@pytest.mark.parametrize("raw,normalized", [
    ("01/02/2019 12:04:05 AM", "2019-01-02 00:04:05"),
    ("01/02/2019 12:04:05 PM", "2019-01-02 12:04:05"),
    ("2019-01-02T03:04:05.999-07:00", "2019-01-02 03:04:05"),
    ("12/31/2018", "2018-12-31 00:00:00"),
    ("MAR 3, 2020", "2020-03-03 00:00:00"),
    ("29-Feb-2020", "2020-02-29 00:00:00"),
])
def test_normalized_rendering(spark, raw, normalized):
    df = spark.createDataFrame([(raw,)], "value string")
    got = with_cell_types(df).select(format_datetime(F.col("ts"))).first()[0]
    assert got == normalized


def test_normalize_datetime_column(spark):
    from cellscope.functions.cell_types import normalize_datetime
    df = spark.createDataFrame([(" 7/4/2021 ",), ("JULY 4, 2021",), ("nope",)], "raw string")
    got = [r.normalized for r in normalize_datetime(df, "raw").collect()]
    assert got == ["2021-07-04 00:00:00", "2021-07-04 00:00:00", None]
