"""Check that every built-in query runs on empty input tables."""

import pytest

from musterbook.catalog import discover_queries
from tests import awkward
from tests.support import precompute_test_results

QUERIES = discover_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "daily_headcount": 366,
    "approx_source_overlap": 3,
    "ingest_to_silver": 7,
    "column_profile": 50,
    "overwrite_evolving": 47,
    "publish_catalog": 16,
}


@pytest.fixture(scope="module")
def rows_from_nothing(request, spark, tmp_path_factory):
    empty_dir = awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
    return precompute_test_results(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_runs_on_empty_tables(request, rows_from_nothing, name):
    assert len(
        rows_from_nothing[request.node.nodeid].result()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
