"""Parity tests between Spark queries and their DuckDB SQL equivalents, where one exists."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import pytest

import forecourt
from forecourt.statements import load_statement
from tests.support import assert_same_rows


def _find_queries_with_sql() -> dict:
    """Find functions taking (spark, data_dir) with a matching sql/<name>.sql next to their module."""
    queries = {}
    for module_info in pkgutil.walk_packages(forecourt.__path__, "forecourt."):
        # The corpus jobs read different tables and have their own SQL parity tests.
        if module_info.name.startswith("forecourt.llm"):
            continue
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and Path(module.__file__)
                .with_name("sql")
                .joinpath(f"{name}.sql")
                .exists()
            ):
                queries[name] = function
    return queries


QUERIES = _find_queries_with_sql()

# Queries that choose their plan based on data size or skew.
ADAPTIVE_QUERIES = [
    "brand_premium",
    "duplicate_observations",
    "moving_avg_price",
    "price_comovement_pairs",
    "price_history",
    "price_outliers",
    "price_percentiles",
    "rebrand_price_effect",
    "similar_station_names",
    "stream_price_alerts",
]


def _assert_matches_sql(name, spark, rough_dir, rough_db):
    actual = QUERIES[name](spark, rough_dir).toArrow()
    expected = rough_db.sql(load_statement(name))
    assert actual.num_rows > 0
    assert actual.column_names == expected.columns
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(name, spark, rough_dir, rough_db):
    _assert_matches_sql(name, spark, rough_dir, rough_db)


@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
def test_large_scale_plan_matches_reference_sql(
    name, spark, rough_dir, rough_db, large_scale_plans
):
    _assert_matches_sql(name, spark, rough_dir, rough_db)
