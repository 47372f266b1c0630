"""Tests that compare each named query with its reference SQL."""

from collections import Counter

import pytest

from starload.plans.queries import silver_build, silver_preview
from starload.registry import get_named_queries
from starload.specification import get_reference_sql
from tests import baselines
from tests.support import compare_with_sql, run_sql, values

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    return compare_with_sql(
        spark, QUERIES_WITH_SQL, tables_dir, as_if_large=request.param == "awkward_dir"
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_preview_returns_ten_complete_silver_rows(spark, awkward_dir):
    silver_rows = run_sql(get_reference_sql(silver_build), awkward_dir).to_pylist()
    preview_counts = Counter(values(silver_preview(spark, awkward_dir)))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(tuple(row.values()) for row in silver_rows)


def test_queries_without_reference_sql_are_covered_by_other_tests():
    baseline_queries = {check.__name__ for check in baselines.CHECKS}
    remaining_queries = (
        set(get_named_queries()) - set(QUERIES_WITH_SQL) - baseline_queries
    )
    assert remaining_queries == {"silver_preview", "missing_revenue_estimates"}
