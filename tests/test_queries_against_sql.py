"""Check that every query expressible in SQL returns the same result as its reference SQL."""

from functools import partial

import pytest

from tests.compare import assert_matches_sql
from tillmart.cli import discover_queries
from tillmart.models import sql as models_sql
from tillmart.plans import sql as plans_sql
from tillmart.quality import sql as quality_sql
from tillmart.reports import sql as reports_sql
from tillmart.session import run_concurrently
from tillmart.sources import sql as sources_sql
from tillmart.streaming import sql as streaming_sql

QUERIES = discover_queries()

# Each query's reference SQL is the constant with the same name in uppercase.
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        sources_sql,
        plans_sql,
        quality_sql,
        reports_sql,
        streaming_sql,
        models_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(
    spark, name, small_tables, odd_tables, empty_tables
):
    def compare(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name]
        )

    run_concurrently(
        spark,
        *(partial(compare, path) for path in (small_tables, odd_tables, empty_tables))
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - SQL_STATEMENTS - {"create_and_seed_tables"})
)
def test_queries_without_reference_sql_return_no_rows_on_empty_tables(
    spark, empty_tables, name
):
    assert QUERIES[name](spark, empty_tables).collect() == []
