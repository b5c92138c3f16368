"""Tests that recovery, retention and merges are idempotent."""

import json
from datetime import timedelta

import pytest

from kerbline.plans import maintenance
from kerbline.plans.loading import load_records
from kerbline.plans.summaries import DailyCounts, SlotStates
from kerbline.schemas import STORED_EVENT_SCHEMA
from kerbline.storage import event_table
from tests.plain_rules import DECODER, validate_object
from tests.support import (
    START,
    assert_same_rows,
    at,
    event,
    make_df,
    collect_rows,
    uid,
    collect_sorted_values,
)


def events(spark, *rows):
    return make_df(spark, list(rows), STORED_EVENT_SCHEMA)


def interrupt(*_):
    raise InterruptedError


def reference_repair(payload):
    """Repair a payload's formatting and return the values to store, or None if still invalid."""
    try:
        text = (payload or b"").decode().lstrip(" \t\r\n")
        parsed, _ = DECODER.raw_decode(text if '"' in text else text.replace("'", '"'))
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    parsed = {key.lower(): value for key, value in parsed.items()}
    if isinstance(parsed.get("event_id"), str):
        parsed["event_id"] = parsed["event_id"].strip(" \t\r\n")
    validation_result = validate_object(parsed)
    return None if isinstance(validation_result, str) else validation_result


def test_compaction_leaves_one_file_per_date_partition(spark, table):
    rows = [event(number, time=at(days=number % 2)) for number in range(12)]
    table.create()
    table.append(events(spark, *rows).repartition(6))
    maintenance.compact(table)
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(collect_rows(table.read()), rows)


def test_retention_resumes_after_failure_and_archived_ids_are_not_reinserted(
    spark, table, tmp_path, monkeypatch
):
    expired_event = event(1)
    slot_state_event = event(2, slot="quiet")
    recent_event = event(3, time=at(days=2))
    table.create(events(spark, expired_event, slot_state_event, recent_event))
    archive_path = str(tmp_path / "archive")
    retention_period = timedelta(days=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(event_table, "write_by_day", interrupt)
        maintenance.archive_old_events(table, archive_path, retention_period)
    assert (table.read().count(), spark.read.parquet(archive_path).count()) == (3, 1)

    for _ in range(2):
        report_df = maintenance.archive_old_events(
            table, archive_path, retention_period
        )
        assert collect_sorted_values(
            report_df, "live_events", "archived_events", "kept_for_state"
        ) == [(2, 1, 1)]
    table.insert_absent(events(spark, expired_event))
    assert_same_rows(collect_rows(table.read()), [slot_state_event, recent_event])


def test_slot_state_merges_are_idempotent_and_order_independent(spark, tmp_path):
    states = SlotStates(spark, tmp_path)
    states.create(events(spark, event(5), event(6, slot="B2")))
    newer_events = [event(7, "EXIT"), event(8, "EXIT", at(hours=1), "new")]
    older_events = [event(4, "EXIT", slot="B2"), event(9, "ENTRY", START, "new")]
    for rows in (newer_events, older_events, newer_events):
        states.merge(events(spark, *rows))
    assert collect_sorted_values(states.read(), "slot_id", "event_id", "change") == [
        ("A1", uid(7), "updated"),
        ("B2", uid(6), "unchanged"),
        ("new", uid(8), "inserted"),
    ]


def test_daily_counts_include_each_event_exactly_once_after_failed_merge(
    spark, tmp_path, monkeypatch
):
    counts = DailyCounts(spark, tmp_path)
    counts.create(events(spark, event(1), event(2, lot="L2")))
    late_event = event(3, "EXIT")
    next_day_event = event(4, time=at(days=1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(counts.table, "upsert", interrupt)
        counts.merge(events(spark, late_event))
    for _ in range(2):
        counts.merge(events(spark, late_event, next_day_event))
    assert collect_sorted_values(
        counts.read(), "lot_id", "change", "events", "entries"
    ) == [
        ("L1", "inserted", 1, 1),
        ("L1", "updated", 2, 1),
        ("L2", "unchanged", 1, 1),
    ]
