"""Test that published events round-trip through Python's JSON parser and both consumer jobs."""

import json
import uuid

import pytest
from kerbline.plans.publishing import (
    publish_events,
    publish_signals,
    republish_stored_events,
)
from kerbline.schemas import WIRE_FIELDS
from kerbline.streaming.drills import publish_and_consume
from tests.plain_rules import MAX_FIELD_LENGTHS, validate_object, validate_payload
from tests.support import (
    START,
    assert_same_rows,
    at,
    collect_rows,
    table_rows,
    make_wire_event,
)


def assert_payloads_match_rows(rows):
    for row in rows:
        assert list(json.loads(row["payload"]).items()) == [
            (key, row[key]) for key in WIRE_FIELDS
        ]


def test_signals_are_published_unchanged_with_unique_uuids(spark, awkward_dir):
    signals = table_rows(awkward_dir, "outgoing_signals")
    published = collect_rows(publish_events(spark, awkward_dir, START))
    assert_same_rows(
        [{name: row[name] for name in signals[0]} for row in published], signals
    )
    assert_payloads_match_rows(published)
    assert {row["timestamp"] for row in published} == {
        "2025-03-29T00:00:00.000000+00:00"
    }
    event_ids = {row["event_id"] for row in published}
    assert len(event_ids) == len(signals)
    assert event_ids == {str(uuid.UUID(event_id, version=4)) for event_id in event_ids}


def test_republished_events_round_trip_to_stored_rows(spark, awkward_dir):
    published = collect_rows(republish_stored_events(spark, awkward_dir))
    assert_payloads_match_rows(published)
    stored = [
        row | {"created_at": None} for row in table_rows(awkward_dir, "slot_events")
    ]
    ingested = [
        validate_payload(row["payload"].encode()) | {"created_at": None}
        for row in published
    ]
    assert_same_rows(ingested, stored)


def test_each_signal_reaches_both_consumers_exactly_once(spark, awkward_dir):
    expected = []
    for signal in table_rows(awkward_dir, "outgoing_signals"):
        result = validate_object(make_wire_event() | signal)
        outcome, values = (
            (result, {}) if isinstance(result, str) else ("stored", result)
        )
        expected.append(
            {
                "signal_id": signal["signal_id"],
                "status_rows": 1,
                "occupied": signal["event_type"] == "ENTRY",
                "outcome": outcome,
                **{name: values.get(name) for name in MAX_FIELD_LENGTHS},
            }
        )
    assert_same_rows(collect_rows(publish_and_consume(spark, awkward_dir)), expected)
