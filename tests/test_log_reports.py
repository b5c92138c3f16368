"""Test log reports against hand-computed results. Invalid payloads are synthetic."""

import json
from datetime import date

from kerbline.functions.times import MINUTE, SECOND
from kerbline.schemas import GROUP_COMMIT_SCHEMA
from tests.support import (
    START,
    at,
    event,
    record,
    make_event_record,
    uid,
    make_wire_event,
)

STORED_TIME = "2025-03-29T00:00:00.000000+00:00"

# Non-contiguous offsets with an out-of-order log time.
SPARSE_LOG = [
    record(offset, None, log_time=at(minutes=m))
    for offset, m in [(10, 0), (11, 20), (15, 10)]
]


def make_commit(next_offset, minutes, group="g"):
    return dict(
        zip(
            GROUP_COMMIT_SCHEMA.names,
            (group, 0, next_offset, at(minutes=minutes)),
            strict=True,
        )
    )


def test_each_record_gets_first_matching_outcome(report):
    log = [
        record(0, make_wire_event(1)),
        record(1, make_wire_event(1)),
        record(2, make_wire_event(2, slot_id=None)),
    ]
    log += [
        record(3, make_wire_event(2), log_time=at(days=1)),
        record(0, make_wire_event(2, slot_id="B2"), partition=1),
    ]
    tables = {"event_log": log, "slot_events": [event(1)]}
    assert report("ingest_outcome_counts", **tables) == [
        (date(2025, 3, 29), 0, 3, 1, 2, 0, 0),
        (date(2025, 3, 29), 1, 1, 0, 0, 1, 0),
        (date(2025, 3, 30), 0, 1, 0, 0, 0, 1),
    ]
    assert report("ingest_ignored_records", **tables) == [
        (0, 0, uid(1), "already_stored", None, None, False),
        (0, 1, uid(1), "already_stored", None, None, False),
        (1, 0, uid(2), "duplicate", 0, 3, True),
    ]


def test_same_instant_with_different_utc_offsets_counts_as_one_version(report):
    reformatted = make_wire_event(
        event_id=f"{{{uid(1)}}}", timestamp="2025-03-29T02:00:00+02:00"
    )
    log = [
        record(5, make_wire_event(1)),
        record(6, reformatted, log_time=at(hours=1)),
        record(7, make_wire_event(2)),
    ]
    log += [
        record(0, make_wire_event(1, slot_id="B2"), partition=1, log_time=at(hours=-1))
    ]
    actual = report("duplicate_id_report", event_log=log)
    assert actual == [(uid(1), 3, 2, 2, 1, 0, 5, at(hours=-1), at(hours=1))]


def test_normalization_audits_only_changed_values_and_preserves_numeric_literals(
    report,
):
    padded = make_wire_event(
        event_id=uid(10).upper(), timestamp="2025-03-29", event_type="EXIT" + " " * 7
    )
    log = [record(0, padded)] + [
        record(
            n,
            json.dumps(make_wire_event(n, timestamp=STORED_TIME)).replace(
                '"A1"', number
            ),
        )
        for n, number in [(1, "1.10"), (2, "1.1")]
    ]
    assert report("ingest_normalization_audit", event_log=log) == [
        (0, 0, "event_id", uid(10).upper(), uid(10)),
        (0, 0, "event_type", "EXIT" + " " * 7, "EXIT" + " " * 6),
        (0, 0, "timestamp", "2025-03-29", STORED_TIME),
    ]
    assert [row[1] for row in report("ingest_backfill", event_log=log)] == [
        "1.10",
        "1.1",
        "A1",
    ]


def test_reports_invalid_records_that_status_job_emits_or_fails_on(report):
    payloads = [
        make_wire_event(0, timestamp=None),
        make_wire_event(1, timestamp=""),
        make_wire_event(2, timestamp=17, event_type="EXIT"),
    ]
    payloads += [make_wire_event(3, slot_id=None), "{"]
    log = [
        record(n, payload, log_time=at(hours=n)) for n, payload in enumerate(payloads)
    ]
    failures = report("status_strict_time_check", event_log=log)
    assert failures == [(0, 1, uid(1), "", True), (0, 2, uid(2), "17", False)]
    assert report("flow_disagreement", event_log=log) == [
        ("L1", "bad_timestamp", 2, 1, 1, at(hours=2)),
        ("L1", "null_value", 1, 1, 1, START),
    ]


def test_key_profile_includes_only_top_level_keys_of_valid_json_objects(report):
    long_key = "k" * 50_001
    payloads = [
        '{"slot_id": "a", "slot_id": 1.50}',
        f'{{"{long_key}": {{"b": 1}}}}',
        '{"c": 1} x',
    ]
    assert report(
        "payload_key_profile", event_log=list(map(record, range(3), payloads))
    ) == [
        (long_key, "object", 1, START, START, False),
        ("slot_id", "number", 1, START, START, True),
    ]


def test_consumer_lag_counts_records_not_offsets(report):
    commits = [
        make_commit(16, 0),
        make_commit(11, 5),
        make_commit(10, 5),
        make_commit(9, 0, group="h"),
    ]
    log = [*SPARSE_LOG, record(3, None, partition=1)]
    assert report("consumer_group_lag", event_log=log, group_offsets=commits) == [
        ("g", 0, 11, 16, 2, at(minutes=10), False),
        ("g", 1, None, 4, 1, START, False),
        ("h", 0, 9, 16, 3, START, True),
        ("h", 1, None, 4, 1, START, False),
    ]


def test_consumer_lag_history_and_rewinds(report):
    commits = [
        make_commit(11, 5),
        make_commit(11, 59),
        make_commit(11, 59),
        make_commit(16, 60),
        make_commit(11, 70),
        make_commit(16, 80),
    ]
    tables = {"event_log": SPARSE_LOG, "group_offsets": commits}
    assert report("consumer_lag_history", **tables) == [
        ("g", 0, START, 2, 1, 49 * MINUTE, 49 * MINUTE),
        ("g", 0, at(hours=1), 3, 2, 60 * MINUTE, 0),
    ]
    assert report("consumer_rewinds", **tables) == [("g", 0, at(minutes=70), 16, 11, 2)]


def test_offset_gaps_are_detected_only_between_records_in_same_partition(report):
    actual = report(
        "log_offset_gaps", event_log=[*SPARSE_LOG, record(99, None, partition=1)]
    )
    assert actual == [(0, 12, 14, 3, at(minutes=20), at(minutes=10))]


def test_partition_load_is_measured_in_bytes_per_hour(report):
    log = [
        record(0, "é"),
        record(1, "abc"),
        record(2, ""),
        record(0, None, partition=1),
    ]
    assert report(
        "log_partition_load", event_log=[*log, record(3, "x", log_time=at(hours=1))]
    ) == [
        (START, 0, 3, 5, 3, 0.75),
        (START, 1, 1, 0, 0, 0.25),
        (at(hours=1), 0, 1, 1, 1, 1.0),
    ]


def test_delivery_lag_can_be_negative_and_lateness_threshold_is_exclusive(report):
    event_times = [at(seconds=seconds) for seconds in (5, 0, -5, -55)]
    log = [
        make_event_record(n, "ENTRY", time, log_time=START)
        for n, time in enumerate(event_times)
    ]
    lags = report("delivery_lag_by_lot", event_log=log)
    assert lags == [("L1", 4, 1, -5 * SECOND, 0, 55 * SECOND, 55 * SECOND, 55 * SECOND)]
    profile = report("lateness_profile", event_log=log)
    assert profile[:3] == [(0, 3, 1, 0.75), (10, 1, 1, 0.25), (60, 0, 0, 0.0)]


def test_order_inversion_is_misleading_only_if_occupancy_changes(report):
    event_specs = [("ENTRY", 9), ("EXIT", 8), ("FAULT", 7), ("ENTRY", 10)]
    log = [
        make_event_record(n, event_type, at(minutes=n), log_time=at(minutes=m))
        for n, (event_type, m) in enumerate(event_specs)
    ]
    log[3]["log_partition"] = 1
    duplicate = log[1] | {"log_offset": 9, "log_time": at(hours=1)}
    assert report("slot_order_inversions", event_log=[*log, duplicate]) == [
        ("L1", 3, 1, 2, 1)
    ]


def test_ingest_stall_requires_gap_over_30_minutes(report):
    stall_end = at(minutes=60, microseconds=1)
    events = [
        event(1, created_at=START),
        event(2, created_at=at(minutes=30)),
        event(3, time=at(minutes=40)),
    ]
    events += [
        event(n, time=at(minutes=m), created_at=stall_end)
        for n, m in [(4, 30), (5, 31)]
    ]
    actual = report("ingest_stalls", slot_events=events)
    assert actual == [(at(minutes=30), stall_end, 30 * MINUTE + 1, 1, 1)]
