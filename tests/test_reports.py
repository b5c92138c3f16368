"""Test reports against reference SQL on typical and edge-case data, and run them on empty input."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from kerbline.catalog import load_expected_sql, reports
from tests.support import assert_same_rows, collect_rows, query_duckdb

REPORTS = reports()
SQL = load_expected_sql()

# Reports that use separate code paths for hot keys and large join inputs.
SIZE_SENSITIVE = [
    "consumer_group_lag",
    "consumer_lag_history",
    "consumer_rewinds",
    "daily_counts_merge",
    "delivery_lag_by_lot",
    "direct_insert",
    "dwell_time_by_lot",
    "event_type_transitions",
    "ingest_ignored_records",
    "ingest_stalls",
    "lateness_profile",
    "log_offset_gaps",
    "lot_daily_peak",
    "lot_full_periods",
    "nearest_free_lots",
    "slot_flapping_bursts",
    "slot_order_inversions",
    "slot_register_audit",
    "slot_state_at_checks",
    "slot_state_history",
    "stay_survival_curve",
    "stream_completed_stays",
    "stream_overstay_alerts",
    "stream_store_confirmation",
    "weekly_demand_profile",
]

# Expected row counts for reports that return rows even when their inputs are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "event_table_setup": 1,
    "ingest_crash_recovery": 3,
    "lateness_profile": 8,
}


class ReportCase(NamedTuple):
    """A report name and the fixture names for its data directory and Spark session."""

    report: str
    data_dir: str
    session: str


def parametrize_cases(names, data_dir, session="spark"):
    cases = [
        pytest.param(ReportCase(name, data_dir, session), id=name) for name in names
    ]
    return pytest.mark.parametrize("case", cases)


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Small Spark jobs mostly wait, so they run concurrently."""

    def run_report(report_name, spark, data_dir):
        return collect_rows(REPORTS[report_name](spark, data_dir))

    get_fixture = request.getfixturevalue
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        c: pool.submit(
            run_report, c.report, get_fixture(c.session), get_fixture(c.data_dir)
        )
        for c in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@parametrize_cases(SQL, "medium_dir")
def test_matches_sql_on_recorded_tables(case, results, medium_dir):
    assert_same_rows(results[case].result(), query_duckdb(medium_dir, SQL[case.report]))


@parametrize_cases(SQL, "awkward_dir")
def test_matches_sql_on_edge_case_tables(case, results, awkward_dir):
    expected = query_duckdb(awkward_dir, SQL[case.report])
    assert expected
    assert_same_rows(results[case].result(), expected)


@parametrize_cases(SIZE_SENSITIVE, "awkward_dir", "huge_spark")
def test_matches_sql_on_large_table_code_paths(case, results, awkward_dir):
    assert_same_rows(
        results[case].result(), query_duckdb(awkward_dir, SQL[case.report])
    )


@parametrize_cases(REPORTS, "empty_dir")
def test_row_count_on_empty_tables(case, results):
    assert len(results[case].result()) == EMPTY_INPUT_ROW_COUNTS.get(case.report, 0)
