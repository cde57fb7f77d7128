"""Report queries agree with their reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from compare import duck, duck_rows, spark_rows
from rollcall.plans import reference_sql
from rollcall.plans import report_queries as R
from rollcall.plans import intake_queries as I

QUERIES = {name: getattr(R, name, None) or getattr(I, name) for name in reference_sql.names()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, root, name):
    got = spark_rows(QUERIES[name](spark, root))
    expected = duck_rows(duck(root), reference_sql.load(name))
    assert got == expected
