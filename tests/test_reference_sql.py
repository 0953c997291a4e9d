"""Each query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from cellscope import lake
from cellscope.sql import reference_queries
from tests.compare import assert_same, duckdb_rows

QUERIES = reference_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["lake_small", "lake_odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    got = getattr(lake, name)(spark, root).collect()
    expected = duckdb_rows(root, QUERIES[name])
    assert_same(got, expected)
