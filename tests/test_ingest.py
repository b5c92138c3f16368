"""Tests for exactly-once ingestion of valid events. Malformed payloads here are synthetic."""

from datetime import UTC, datetime

import pytest
from kerbline.plans.loading import (
    SEED_EVENT,
    event_table_setup,
    insert_rows,
    load_records,
)
from kerbline.schemas import INPUT_TABLE_SCHEMAS, LOG_RECORD_SCHEMA, STORED_EVENT_SCHEMA
from kerbline.storage.event_table import EventTable
from kerbline.streaming import drills
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    plan_of,
    record,
    collect_rows,
    table_rows,
    uid,
    collect_sorted_values,
    make_wire_event,
    write_parquet,
)


def fail(*_):
    raise OSError("storage is down")


def test_anti_join_with_stored_ids_does_not_reshuffle_large_batch(
    huge_spark, quarantine, tmp_path, monkeypatch
):
    table = EventTable(huge_spark, tmp_path / "events")
    plans = []

    def capture_plan_and_append(events):
        plans.append(plan_of(events))
        EventTable.append(table, events)

    table.create(
        make_df(huge_spark, [event(n) for n in range(20)], STORED_EVENT_SCHEMA)
    )
    monkeypatch.setattr(table, "append", capture_plan_and_append)
    records = [record(n, make_wire_event(10 + n % 30)) for n in range(60)]
    load_records(make_df(huge_spark, records, LOG_RECORD_SCHEMA), table, quarantine)
    plan_above_cache = plans[0].partition("InMemoryTableScan")[0]
    assert "LeftAnti" in plan_above_cache and "Exchange" not in plan_above_cache
    assert collect_sorted_values(table.read(), "event_id") == [
        uid(n) for n in range(40)
    ]


@pytest.mark.parametrize("last", [False, True])
def test_crash_drill_counts_duplicated_modified_and_missing_rows(
    spark, table, quarantine, tmp_path, last
):
    table.create(make_df(spark, [event(0)], STORED_EVENT_SCHEMA))
    data_file = tmp_path / "events" / "generation=0" / "history" / "more.parquet"
    write_parquet(data_file, [event(1), event(2), event(3)], STORED_EVENT_SCHEMA)
    collector = drills._StageMetricsCollector(table, quarantine)
    assert tuple(collector.measure("whole").first()) == ("whole", 4, 4, 0, 0)
    write_parquet(
        data_file, [event(1), event(1), event(2, "EXIT")], STORED_EVENT_SCHEMA
    )
    assert tuple(collector.measure("harmed", last).first()) == ("harmed", 4, 3, 0, 2)


def test_crash_drill_joins_rows_only_if_a_file_changed(
    spark, table, quarantine, monkeypatch
):
    plans, original_row_count = [], drills._row_count

    def capture_plan_and_count(df):
        plans.append(plan_of(df))
        return original_row_count(df)

    monkeypatch.setattr(drills, "_row_count", capture_plan_and_count)
    table.create(make_df(spark, [event(1)], STORED_EVENT_SCHEMA))
    collector = drills._StageMetricsCollector(table, quarantine)
    collector.measure("before")
    table.append(make_df(spark, [event(2)], STORED_EVENT_SCHEMA))
    assert tuple(collector.measure("grown").first()) == ("grown", 2, 2, 0, 0)
    assert not any("Join" in plan for plan in plans)
    table.rewrite()
    assert tuple(collector.measure("moved").first()) == ("moved", 2, 2, 0, 0)
    assert any("Join" in plan for plan in plans)


def test_setup_inserts_one_seed_row_with_current_timestamp(spark, awkward_dir):
    start_time = datetime.now(UTC)
    rows = collect_rows(event_table_setup(spark, awkward_dir))
    [seed_time] = [
        row["event_time"] for row in rows if row["event_id"] == SEED_EVENT["event_id"]
    ]
    assert start_time <= seed_time <= datetime.now(UTC)
    seed_row = SEED_EVENT | {"event_time": seed_time, "created_at": seed_time}
    assert_same_rows(rows, [seed_row, *table_rows(awkward_dir, "slot_events")])


def test_manual_insert_preserves_explicit_created_at(spark, table):
    manual_events = [
        event(1, "EXIT"),
        event(2),
        event(3, created_at=at(days=-1)),
        event(2, "EXIT"),
    ]
    rows = [
        row | {"row_no": n, "event_time": "2025-03-29"}
        for n, row in enumerate(manual_events)
    ]
    table.create(make_df(spark, [event(1)], STORED_EVENT_SCHEMA))
    report = insert_rows(
        make_df(spark, rows, INPUT_TABLE_SCHEMAS["manual_rows"]), table, at(hours=5)
    )
    outcomes = [
        outcome for _, outcome in collect_sorted_values(report, "row_no", "outcome")
    ]
    assert outcomes == ["already_stored", "inserted", "inserted", "duplicate"]
    assert_same_rows(
        collect_rows(table.read()),
        [event(1), event(2, created_at=at(hours=5)), manual_events[2]],
    )
