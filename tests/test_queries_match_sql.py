"""Test that every query with a reference SQL statement returns exactly the same result as that statement."""

import inspect
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql

_MODULES = (
    "landing",
    "profiling",
    "steps",
    "cleaners",
    "exports",
    "training",
    "evaluation",
    "scoring",
)

# These queries initialize centers from the first k points, so they raise on empty input.
_QUERIES_REQUIRING_POINTS = {
    "zfilter_to_lloyd_flow",
    "first_starting_points",
    "lloyd_history",
    "lloyd_last_centers",
    "lloyd_final_summary",
    "lloyd_resume_job",
    "lloyd_wide_vectors",
    "regime_holdout_job",
}


def _discover_sql_queries():
    for module_name in _MODULES:
        sql_module = import_module(f"climasift.queries.{module_name}_sql")
        for query_name, query in inspect.getmembers(
            import_module(f"climasift.queries.{module_name}"), inspect.isfunction
        ):
            if not query_name.startswith("_") and hasattr(
                sql_module, query_name.upper()
            ):
                yield pytest.param(
                    query, getattr(sql_module, query_name.upper()), id=query_name
                )


parametrize_sql_queries = pytest.mark.parametrize(
    ("query", "statement"), list(_discover_sql_queries())
)


@parametrize_sql_queries
def test_matches_sql_on_realistic_tables(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@parametrize_sql_queries
def test_matches_sql_on_edge_cases(spark, odd_dir, query, statement):
    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)


@parametrize_sql_queries
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, query, statement):
    if query.__name__ in _QUERIES_REQUIRING_POINTS:
        with pytest.raises(ValueError, match="from 0 points"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), statement, empty_dir)
