"""Test that every query with an exact result matches its reference SQL."""

import pytest

from loanflow.queries.catalog import all_queries, has_reference_sql
from tests.support import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_book(spark, sample_book, name):
    assert_matches_sql(QUERIES[name](spark, sample_book), name, sample_book)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_book(spark, messy_book, name):
    assert_matches_sql(QUERIES[name](spark, messy_book), name, messy_book)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_book(spark, empty_book, name):
    result_df = QUERIES[name](spark, empty_book)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, name, empty_book)
    else:
        assert result_df.collect() == []
