"""Tests for streaming view output across repeated stops and restarts."""

from datetime import timedelta

import pytest

from kerbline.catalog import prepend_shared_views
from kerbline.streaming import windows
from kerbline.streaming.confirmation import StoreConfirmations
from tests.support import (
    at,
    group_rows,
    query_duckdb,
    collect_sorted_values,
)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"])
def test_window_counts_drop_only_records_behind_two_hour_watermark(
    request, spark, data_dir
):
    data_dir = request.getfixturevalue(data_dir)
    watermark_delay = timedelta(hours=2)
    arrivals_sql = prepend_shared_views("""
        SELECT lot_id, occupied, event_timestamp AS time,
               time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS window_start,
               max(event_timestamp) OVER (ORDER BY log_time, log_partition, log_offset) AS newest
        FROM located_rows
    """)
    rows = query_duckdb(data_dir, arrivals_sql)
    closed_window_cutoff = (
        max(row["time"] for row in rows) - watermark_delay - timedelta(minutes=15)
    )
    result = windows.stream_lot_window_counts(spark, data_dir)
    output_by_window = group_rows(
        collect_sorted_values(result, *result.columns), lambda row: row[:2]
    )

    for key, window_rows in group_rows(
        rows, lambda row: (row["lot_id"], row["window_start"])
    ).items():
        on_time_occupancy = [
            row["occupied"]
            for row in window_rows
            if row["newest"] - row["time"] < watermark_delay
        ]
        if key in output_by_window or (
            on_time_occupancy and key[1] < closed_window_cutoff
        ):
            [(_, _, record_count, entry_count)] = output_by_window.pop(key)
            assert len(on_time_occupancy) <= record_count <= len(window_rows)
            assert (
                sum(on_time_occupancy)
                <= entry_count
                <= sum(row["occupied"] for row in window_rows)
            )
    assert not output_by_window
