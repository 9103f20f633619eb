"""Test catalog queries against their reference SQL and on empty tables."""

import pytest

from postpulse.plans import SQL_QUERY_NAMES, load_reference_sql
from postpulse.plans.catalog import QUERIES
from tests.support import assert_rows_equal, run_sql


def test_every_reference_sql_has_a_catalog_query():
    assert SQL_QUERY_NAMES <= QUERIES.keys()


@pytest.mark.parametrize("dataset", ["sample", "awkward_data", "no_data"])
@pytest.mark.parametrize("name", sorted(SQL_QUERY_NAMES))
def test_query_matches_reference_sql(spark, request, name, dataset):
    dataset_path = request.getfixturevalue(dataset)
    expected = run_sql(dataset_path, load_reference_sql(name))
    assert expected.num_rows or dataset == "no_data"
    assert_rows_equal(QUERIES[name](spark, dataset_path), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_QUERY_NAMES))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, no_data, name
):
    assert QUERIES[name](spark, no_data).collect() == []
