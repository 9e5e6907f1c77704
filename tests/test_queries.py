"""Tests that every registered query with a SQL equivalent returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from practice_marts.registry import equivalent_sql, discover_queries
from tests.support import assert_matches_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if equivalent_sql(query)
}

# Queries that use a different plan when a key is skewed or a join side is too large to broadcast.
SIZE_DEPENDENT_QUERIES = (
    "duplicate_ids",
    "duplicate_session_clusters",
    "freshness_history",
    "name_typo_clusters",
    "name_variants",
    "quarantine_failed_rows",
    "session_version_history",
    "stream_apply_edits",
    "summary_by_preferred_name",
    "upsert_latest_versions",
)


def check(spark, name, data_dir):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Check the selected queries concurrently, as small tables otherwise leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, spark, name, data_dir) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data_and_edge_cases(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_table_plan(spark, awkward_dir, name):
    check(spark, name, awkward_dir)
