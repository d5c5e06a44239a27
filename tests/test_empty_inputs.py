"""Tests that queries without reference SQL also handle empty input tables."""

import pytest

from tickerloom.functions.keywords import keyword_count
from tickerloom.queries.catalog import all_queries, sql_of

QUERIES_WITHOUT_SQL = {
    name: query for name, query in all_queries().items() if not sql_of(query)
}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows_except_for_generated_keywords(
    spark, empty_dir, name
):
    keyword_row_counts = {
        "keyword_batches": keyword_count(3),
        "keyword_yield_forecast": 7 * 38**3,
    }
    expected = keyword_row_counts.get(name, 0)
    assert QUERIES_WITHOUT_SQL[name](spark, empty_dir).toArrow().num_rows == expected
