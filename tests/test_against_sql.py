"""Check that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.odd_tables import get_table_schemas, write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, settings
from tillhouse.catalog import available_queries


def find_queries_with_sql(*packages: str) -> list:
    """Pair each query function ``module.name`` with its reference SQL ``module_sql.NAME``, if defined."""
    pairs = []
    for name, query in available_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if sql_module_name.split(".")[1] in packages and find_spec(sql_module_name):
            if sql := getattr(
                import_module(sql_module_name), query.__name__.upper(), None
            ):
                pairs.append(pytest.param(query, sql, id=name))
    return pairs


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in get_table_schemas()}
    )


@pytest.mark.parametrize(("query", "sql"), find_queries_with_sql("reports", "models"))
def test_report_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(("query", "sql"), find_queries_with_sql("reports", "models"))
def test_report_on_edge_case_tables_without_broadcast_joins(spark, odd_dir, query, sql):
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize(("query", "sql"), find_queries_with_sql("reports", "models"))
def test_report_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)


@pytest.mark.parametrize(("query", "sql"), find_queries_with_sql("rehearsals"))
def test_dry_run_on_edge_case_tables(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
