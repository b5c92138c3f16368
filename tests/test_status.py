"""Test the streaming status job's starting offsets, console output and stop conditions."""

import pytest

from kerbline.streaming.status import start_status_job, status_console_preview
from tests.support import table_rows, collect_sorted_values


def test_console_preview_returns_latest_records(spark, small_dir):
    log = table_rows(small_dir, "event_log")
    sorted_records = sorted(
        (r["log_time"], r["log_partition"], r["log_offset"], len(log)) for r in log
    )
    preview_df = status_console_preview(spark, small_dir)
    actual = collect_sorted_values(
        preview_df, "kafka_timestamp", "partition", "offset", "batch_rows"
    )
    assert actual == sorted_records[-20:]
