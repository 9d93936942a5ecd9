"""Test that every query handles a study with rule tables but no data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_study import write_study
from tests.support import assert_same_rows, collect_rows, run_reference_sql
from trialmill.queries.index import discover_queries, build_all_statements

QUERIES = discover_queries()
STATEMENTS = build_all_statements()

# Expected row counts for queries that have no reference SQL and return rows even on empty input.
FIXED_ROW_COUNTS = {"task_effect_report": 12, "approx_cohort_counts": 1}


@pytest.fixture(scope="module")
def empty_folder(data_dir, tmp_path_factory) -> str:
    return str(
        write_study(tmp_path_factory.mktemp("empty-study"), data_dir / "sf0.001")
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_folder):
    """Return a future for each selected query. Small queries are latency-bound, so they run concurrently."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "empty_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: collect_rows(QUERIES[name](spark, empty_folder)), name
            )
            for name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_study(empty_results, empty_folder, name):
    rows = empty_results[name].result()
    if name in STATEMENTS:
        assert_same_rows(rows, run_reference_sql(empty_folder, name))
    else:
        assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
