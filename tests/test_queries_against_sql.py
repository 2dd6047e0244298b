"""Check that each query with a reference SQL implementation matches it on the sample warehouse."""

import importlib

import pytest

from tests.sql_check import assert_same_rows, run_sql
from txscore.plans import registry
from txscore.plans.catalog import named_queries


def sql_of(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "query",
    list(filter(sql_of, named_queries().values())),
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(query(spark, tables).toArrow(), run_sql(sql_of(query), tables))
