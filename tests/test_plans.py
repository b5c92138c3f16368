"""Test physical plans for the expected file scans, JSON parsing and shuffles."""

import re

import pytest

from kerbline.catalog import reports
from kerbline.operators.status import get_slot_status_rows
from kerbline.operators.validation import (
    validate_records,
    deduplicate_records,
    valid_records,
)
from kerbline.sources.replay import in_any_order, in_log_order, in_time_order
from kerbline.sources.tables import repartition_across_cores, read_table
from tests.support import plan_of


def report_plan(spark, data_dir, name):
    return plan_of(reports()[name](spark, data_dir))


@pytest.fixture
def log(spark, small_dir):
    return read_table(spark, small_dir, "event_log")


def test_filters_on_parsed_fields_do_not_reparse_payload(log):
    assert plan_of(get_slot_status_rows(log).where("occupied")).count("from_json") == 1
    baseline_parse_count = plan_of(validate_records(log)).count("from_json")
    assert (
        plan_of(valid_records(log).where("lot_id > 'A'")).count("from_json")
        == baseline_parse_count
    )


def test_log_parsing_uses_no_shuffle_or_python_udf(log):
    for plan in map(plan_of, (validate_records(log), get_slot_status_rows(log))):
        assert not re.search("Exchange|Python|Arrow", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(log):
    post_shuffle, pre_shuffle = plan_of(deduplicate_records(valid_records(log))).split(
        "Exchange"
    )
    assert "partial_min_by" in pre_shuffle and "min_by" in post_shuffle


def test_repartition_is_skipped_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_across_cores(df, ["id"]) is df


@pytest.mark.parametrize(
    "name, unread",
    [
        ("log_partition_load", "log_offset"),
        ("parking_stays", "created_at"),
        ("district_traffic_rollup", "event_id"),
        ("weekly_demand_profile", "event_id"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, name, unread):
    assert unread not in report_plan(spark, small_dir, name)


def test_entry_filter_is_pushed_down_to_file_scan(spark, small_dir):
    plan = report_plan(spark, small_dir, "weekly_demand_profile")
    assert re.search(r"PushedFilters: \[[^\]]*event_type,ENTRY", plan)


@pytest.mark.parametrize("name", ["parking_stays", "slot_flapping_bursts"])
def test_per_slot_reports_shuffle_events_once(spark, small_dir, name):
    assert report_plan(spark, small_dir, name).count("Exchange") == 1


@pytest.mark.parametrize("name", ["lot_hourly_occupancy", "lot_occupancy_outlook"])
def test_lots_and_occupancy_changes_share_one_file_scan(spark, small_dir, name):
    # The second FileScan reads the slot register.
    assert report_plan(spark, small_dir, name).count("FileScan") == 2


@pytest.mark.parametrize("name", ["audit_sample_per_lot", "top_slots_by_turnover"])
def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, small_dir, name
):
    assert re.search("WindowGroupLimit .*Partial", report_plan(spark, small_dir, name))


def test_current_state_uses_partial_aggregation_and_no_window(spark, small_dir):
    lines = report_plan(spark, small_dir, "slot_current_state").splitlines()
    assert not any("Window" in line for line in lines)
    [scan_index] = [
        n for n, line in enumerate(lines) if "FileScan parquet [event_id" in line
    ]
    shuffle_index = max(
        n for n, line in enumerate(lines[:scan_index]) if "Exchange hash" in line
    )
    assert "partial_min" in lines[shuffle_index + 1]


def test_backfill_reads_log_positions_without_join(spark, small_dir):
    assert "Join" not in report_plan(spark, small_dir, "ingest_backfill")


@pytest.mark.parametrize("order", [in_any_order, in_time_order, in_log_order])
def test_replay_batches_are_split_without_shuffle(log, order):
    assert not any(
        "Exchange" in plan_of(log.where(batch_filter)) for batch_filter in order(log)
    )
