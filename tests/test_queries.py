"""Check that every query with a SQL equivalent returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_rows, run_reference_sql
from trialmill.queries.index import discover_queries, build_all_statements

QUERIES = discover_queries()

# Together, these cover every stage of the three jobs.
END_TO_END_JOBS = [
    "event_etl_job",
    "build_events",
    "behavior_qc_job",
    "scan_quality_job",
]

ORDER_DEPENDENT = [
    "build_events_corrected",
    "events_switching",
    "event_timing_audit",
    "split_half_reliability",
    "truncate_runs_corrected",
    "rescore_after_truncation",
    "scanner_drift_report",
]


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_folder):
    """Return a future per selected query. Small queries are latency-bound, so run them concurrently."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "odd_results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: collect_rows(QUERIES[name](spark, odd_folder)), name
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", build_all_statements())
def test_query_matches_reference_sql_on_edge_cases(odd_results, odd_folder, name):
    expected = run_reference_sql(odd_folder, name)
    assert expected
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_matches_reference_sql_on_sample_study(spark, sample_folder, name):
    assert_same_rows(
        QUERIES[name](spark, sample_folder), run_reference_sql(sample_folder, name)
    )


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_query_matches_reference_sql_with_skew_handling(
    spark, odd_folder, small_tasks, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_folder), run_reference_sql(odd_folder, name)
    )
