"""Check that every query with a reference SQL statement returns exactly the same result as that SQL in DuckDB."""

import pytest

from musterbook import statements
from musterbook.catalog import discover_queries
from tests.support import (
    FORCE_SKEW_SETTINGS,
    assert_same_rows,
    database,
    precompute_test_results,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def stated_results(request, spark, sample_dir, awkward_dir):
    """Precompute results, using default settings for sample data and forcing all skew handling for edge-case data."""
    skew_session = spark.newSession()
    for setting, value in FORCE_SKEW_SETTINGS.items():
        skew_session.conf.set(setting, value)

    def run_query(dataset: str, name: str) -> tuple[list[str], list]:
        result = (
            QUERIES[name](spark, sample_dir)
            if dataset == "sample"
            else QUERIES[name](skew_session, awkward_dir)
        )
        return result.columns, result.collect()

    return precompute_test_results(request, run_query)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & statements.available().keys()))
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_query_matches_reference_sql(request, stated_results, dataset, name):
    columns, rows = stated_results[request.node.nodeid].result()
    expected = database(request.getfixturevalue(f"{dataset}_dir")).sql(
        statements.build_statement(name)
    )
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
