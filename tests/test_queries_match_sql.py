"""Test that every query expressible in SQL matches its DuckDB reference query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests import awkward_data
from tests.support import assert_no_cross_join, assert_same_table, run_sql, sale
from tillhouse.queries import Query, catalog
from tillhouse.tables import RAW


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)


parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in catalog().items()
        if get_reference_sql(query)
    ],
)


def check(spark, query: Query, data_dir: str) -> None:
    result_df = query(spark, data_dir)
    assert_no_cross_join(result_df)
    assert_same_table(result_df, run_sql(data_dir, get_reference_sql(query)))


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, query, sample_dir):
    check(spark, query, sample_dir)


@parametrize_queries
@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_case_tables_without_broadcast(spark, query, awkward_dir):
    check(spark, query, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_staging",
        "transform_load_fact",
        "first_load_report",
        "restart_stopped_load",
    ],
)
def test_matches_sql_on_failing_batch(spark, name, tmp_path):
    tables = awkward_data.tables(seed=2)
    # Add a synthetic out-of-range time on a row that later rows supersede.
    tables[RAW].append({"raw_id": 0, **sale("HOT", time="25:00")})
    check(spark, catalog()[name], awkward_data.write(tmp_path, tables))


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, query, empty_dir):
    check(spark, query, empty_dir)
