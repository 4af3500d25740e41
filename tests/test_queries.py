"""Test named queries against their reference SQL and on edge-case and empty tables."""

import pytest

from coldlane.plans.catalog import all_queries
from coldlane.plans.sql import has_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# These queries report on a fixed list of models or checks, so they return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {"build_all_models": 5, "staging_data_tests": 4}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(name, data_dir)
    assert len(expected) > 0
    result = QUERIES[name](spark, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
