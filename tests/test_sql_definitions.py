"""Verify that each built-in query with a SQL definition returns exactly the same result as that SQL."""

import pytest

from cardledger.definitions import definition_files, load_sql_definition
from cardledger.registry import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()

parametrize_sql_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in definition_files()]
)


def check(spark, name, folder):
    assert_matches_sql(
        QUERIES[name](spark, str(folder)), load_sql_definition(name), folder
    )


@parametrize_sql_queries
def test_matches_sql_on_sample_warehouse(spark, data_root, name):
    check(spark, name, data_root / "sf0.01")


@parametrize_sql_queries
def test_matches_sql_on_edge_cases_and_skew_with_large_table_plans(
    spark, as_if_large, odd_folder, name
):
    check(spark, name, odd_folder)
