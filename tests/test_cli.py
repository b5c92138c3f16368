"""End-to-end CLI tests using local directories for storage."""

import re
import shlex
from pathlib import Path

import pytest

from kerbline.catalog import load_expected_sql, reports
from kerbline.cli import main
from kerbline.plans.summaries import DailyCounts, SlotStates
from kerbline.schemas import STORED_EVENT_SCHEMA
from kerbline.streaming.confirmation import StoreConfirmations
from kerbline.streaming.live_state import AvailabilityBoard
from tests.support import (
    assert_same_rows,
    at,
    event,
    make_df,
    collect_rows,
    query_duckdb,
    uid,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture
def kerbline(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(shlex.split(command.replace("@", f"{tmp_path}/")))


def test_published_signals_propagate_to_event_table_and_views(
    spark, kerbline, table, tmp_path, capsys
):
    slots = [{"lot_id": "L1", "slot_id": slot} for slot in ("A1", "B2", None)]
    signals = [
        slot | {"signal_id": n, "event_type": "ENTRY"} for n, slot in enumerate(slots)
    ]
    write_tables(tmp_path, outgoing_signals=signals, slots=slots[:2])

    kerbline("setup --store @events")
    kerbline("publish --signals @outgoing_signals.parquet --log @log --outbox @outbox")
    kerbline("status --log @log --checkpoint @at/status --start earliest")
    assert capsys.readouterr().out.count("|ENTRY") == 3

    kerbline(
        "ingest --log @log --store @events --quarantine @bad --checkpoint @in --progress @p"
    )
    assert collect_sorted_values(table.read(), "slot_id") == ["A1", "B2", "T1"]
    assert collect_sorted_values(spark.read.parquet(f"{tmp_path}/bad"), "reason") == [
        "null_value"
    ]
    assert (
        sum(collect_sorted_values(spark.read.parquet(f"{tmp_path}/p"), "stored")) == 2
    )

    kerbline(
        "confirm --log @log --table @events --target @confirmed --checkpoint @at/confirm"
    )
    confirmations = StoreConfirmations(spark, tmp_path / "confirmed")
    assert collect_sorted_values(confirmations.read(), "confirmed") == [True, True]

    dimension_args = "--slots @slots.parquet --lots @lots.parquet"
    kerbline(
        f"board --log @log --table @events {dimension_args} --target @board --checkpoint @at/board"
    )
    assert collect_sorted_values(
        AvailabilityBoard(spark, tmp_path / "board").read(), "occupied_slots"
    ) == [2]

    kerbline(
        "live distinct-events --log @log --target @distinct --checkpoint @at/distinct"
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/distinct"), "slot_id"
    ) == ["A1", "B2"]


def test_summaries_and_alerts_backfill_from_table_history(
    spark, kerbline, table, tmp_path
):
    history = [
        event(1, time=at(hours=1)),
        event(2, slot="B2"),
        event(3, "EXIT", at(days=3), "C3"),
    ]
    table.create(make_df(spark, history, STORED_EVENT_SCHEMA))
    late_events = [event(4, "EXIT"), event(5, "EXIT", at(hours=1), "B2")]
    table.insert_absent(make_df(spark, late_events, STORED_EVENT_SCHEMA))
    kerbline("compact --table @events")
    for _ in range(2):
        kerbline(
            "summarise --table @events --target @derived --checkpoint @at/summaries"
        )
        kerbline("overstays --table @events --target @alerts --checkpoint @at/alerts")
    counts = DailyCounts(spark, tmp_path / "derived/daily_counts").read()
    assert collect_sorted_values(counts, "events") == [1, 4]
    states = SlotStates(spark, tmp_path / "derived/slot_states").read()
    assert collect_sorted_values(states, "slot_id", "occupied") == [
        ("A1", True),
        ("B2", False),
        ("C3", False),
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/alerts"), "entry_event_id"
    ) == [uid(1)]


def test_report_is_written_to_output_directory(spark, kerbline, small_dir, tmp_path):
    kerbline(f"report lot_availability --data {small_dir} --output @result")
    expected = query_duckdb(small_dir, load_expected_sql()["lot_availability"])
    assert_same_rows(collect_rows(spark.read.parquet(f"{tmp_path}/result")), expected)


def test_reports_read_table_and_log_written_by_jobs(spark, kerbline, tmp_path):
    kerbline("setup --store @slot_events")
    kerbline("compact --table @slot_events")
    kerbline("republish --table @slot_events --log @event_log")
    kerbline("report ingest_outcome_counts --data @ --output @result")
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/result"), "already_stored"
    ) == [1]


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in reports())


def test_docs_list_every_report_with_its_module():
    guide = (Path(__file__).parents[1] / "docs" / "reports.md").read_text("utf-8")
    documented_modules = {
        name: f"kerbline.{module}"
        for name, module in re.findall(r"`(\w+)` \| `(.+?)`", guide)
    }
    assert documented_modules == {
        name: report.__module__ for name, report in reports().items()
    }
