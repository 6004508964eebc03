"""Check each named query that has equivalent SQL against the DuckDB result."""

import pytest

from jamcast.plans.catalog import get_equivalent_sql, get_named_queries
from tests.support import assert_same_rows, get_physical_plan

WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, duck, name):
    query = WITH_SQL[name]
    result_df = query(spark, data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)
    assert_same_rows(result_df, duck.sql(get_equivalent_sql(query)))
