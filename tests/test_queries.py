"""Test that each query matches the results of its reference SQL, where one is defined."""

import pytest

from ludolake.queries.index import all_queries
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    snapshot_dir = str(data_dir / "sf0.001")
    assert_matches_sql(
        QUERIES_WITH_SQL[name].run(spark, snapshot_dir),
        QUERIES_WITH_SQL[name].sql,
        snapshot_dir,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name].run(spark, awkward_dir),
        QUERIES_WITH_SQL[name].sql,
        awkward_dir,
    )
