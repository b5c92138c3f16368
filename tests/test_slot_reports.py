"""Test slot and lot reports against hand-computed results on small inputs."""

from datetime import date

import pytest

from kerbline.functions.times import HOUR, MINUTE
from tests.support import START, at, event, uid


def history(*event_specs, slot="A1", lot="L1", first_id=1):
    """Build one slot's events from ``(event_type, minutes after START)``, with sequential IDs."""
    return [
        event(first_id + n, kind, at(minutes=m), slot, lot)
        for n, (kind, m) in enumerate(event_specs)
    ]


def listed(*slot_ids, lot="L1", kind=None):
    return [{"lot_id": lot, "slot_id": slot, "slot_kind": kind} for slot in slot_ids]


def make_check(check_id, minutes, seen_occupied, slot="A1"):
    fields = {"lot_id": "L1", "slot_id": slot, "checked_at": at(minutes=minutes)}
    return {"check_id": check_id, "seen_occupied": seen_occupied, **fields}


# An exit from a free slot, a repeated entry, a lowercase entry, a zero-length stay and an open stay.
REPEATED_ENTRY_HISTORY = history(
    ("EXIT", 0), ("ENTRY", 10), ("ENTRY", 20), ("entry", 40)
)
REPEATED_ENTRY_HISTORY += history(
    ("ENTRY", 50), ("FAULT", 50), ("ENTRY", 60), first_id=5
)


def test_state_since_is_start_of_latest_run_even_with_tied_timestamps(report):
    same_state_events = history(("ENTRY", 0), ("ENTRY", 9), slot="B2", first_id=20)
    tied_events = history(
        ("ENTRY", 0),
        ("ENTRY", 5),
        ("EXIT", 5),
        ("ENTRY", 7),
        ("ENTRY", 8),
        slot="C3",
        first_id=30,
    )
    assert report(
        "slot_current_state",
        slot_events=REPEATED_ENTRY_HISTORY[:6] + same_state_events + tied_events,
    ) == [
        ("L1", "A1", uid(6), "FAULT", at(minutes=50), False, at(minutes=50), 6),
        ("L1", "B2", uid(21), "ENTRY", at(minutes=9), True, START, 2),
        ("L1", "C3", uid(34), "ENTRY", at(minutes=8), True, at(minutes=7), 5),
    ]


def test_state_history_keeps_zero_length_runs(report):
    assert report("slot_state_history", slot_events=REPEATED_ENTRY_HISTORY[3:6]) == [
        ("L1", "A1", 1, False, uid(4), at(minutes=40), at(minutes=50), 1),
        ("L1", "A1", 2, True, uid(5), at(minutes=50), at(minutes=50), 1),
        ("L1", "A1", 3, False, uid(6), at(minutes=50), None, 1),
    ]


def test_any_non_entry_event_ends_stay(report):
    assert report("parking_stays", slot_events=REPEATED_ENTRY_HISTORY) == [
        (
            uid(2),
            "L1",
            "A1",
            at(minutes=10),
            uid(4),
            "entry",
            at(minutes=40),
            30 * MINUTE,
            1,
        ),
        (uid(5), "L1", "A1", at(minutes=50), uid(6), "FAULT", at(minutes=50), 0, 0),
        (uid(7), "L1", "A1", at(minutes=60), None, None, None, None, 0),
    ]


def test_dwell_time_percentiles_are_not_interpolated(report):
    open_stay_events = history(("ENTRY", 0), lot="L2", first_id=20)
    assert report(
        "dwell_time_by_lot", slot_events=REPEATED_ENTRY_HISTORY + open_stay_events
    ) == [
        ("L1", 2, 1, 15 * MINUTE, 0, 30 * MINUTE, 30 * MINUTE),
        ("L2", 0, 1, None, None, None, None),
    ]


def test_survival_curve_censors_open_stays_at_end_of_history(report):
    events = history(
        ("ENTRY", 0),
        ("EXIT", 15),
        ("ENTRY", 20),
        ("EXIT", 80),
        ("ENTRY", 90),
        ("ENTRY", 120),
    )
    curve = report("stay_survival_curve", slot_events=events)[:3]
    two_thirds = pytest.approx(2 / 3)
    assert curve == [
        ("L1", 15, two_thirds, 2),
        ("L1", 30, two_thirds, 1),
        ("L1", 60, 0, 0),
    ]


def test_turnover_breaks_ties_by_occupied_time_then_slot_id(report):
    other_events = [
        event(20 + n, "ENTRY", at(minutes=m), s)
        for n, (s, m) in enumerate(zip("aBZ", (50, 50, 0)))
    ]
    assert report(
        "top_slots_by_turnover", slot_events=REPEATED_ENTRY_HISTORY + other_events
    ) == [
        ("L1", 1, "A1", 3, 30 * MINUTE, 3 / 6),
        ("L1", 2, "Z", 1, HOUR, 1 / 6),
        ("L1", 3, "B", 1, 10 * MINUTE, 1 / 6),
    ]


def test_utilisation_counts_only_registered_slots_with_events(report):
    events = [
        *REPEATED_ENTRY_HISTORY,
        event(20, "EXIT", slot="B2"),
        event(21, slot="unlisted"),
    ]
    slots = listed("A1", "A1", "B2", "silent", kind="standard") + listed("A1")
    assert report("slot_kind_utilisation", slot_events=events, slots=slots) == [
        ("L1", "standard", 2, 3, 0.25),
        ("L1", "unspecified", 1, 3, 0.5),
    ]


def test_transitions_preserve_raw_event_types(report):
    assert report(
        "event_type_transitions", slot_events=REPEATED_ENTRY_HISTORY[1:6]
    ) == [
        ("L1", "ENTRY", "ENTRY", 1, 1, 0, False),
        ("L1", "ENTRY", "FAULT", 1, 1, 1, True),
        ("L1", "ENTRY", "entry", 1, 1, 0, True),
        ("L1", "entry", "ENTRY", 1, 1, 0, True),
    ]


def test_flapping_burst_requires_five_events_at_most_one_minute_apart(report):
    burst_events = history(
        *zip(["ENTRY", "EXIT", "FAULT", "ENTRY", "EXIT"], [0, 1, 1, 2, 3])
    )
    below_threshold_events = [
        event(10 + n, time=at(minutes=4, microseconds=1 + n)) for n in range(4)
    ]
    assert report(
        "slot_flapping_bursts", slot_events=burst_events + below_threshold_events
    ) == [("L1", "A1", START, at(minutes=3), 5, 3)]


def test_check_matches_latest_event_at_or_before_check_time(report):
    checks = [
        make_check(1, -1, True),
        make_check(2, 50, True),
        make_check(2, 50, True),
        make_check(3, 30, None),
    ]
    assert report(
        "slot_state_at_checks", slot_events=REPEATED_ENTRY_HISTORY, slot_checks=checks
    ) == [
        (1, None, None, None, None),
        (2, uid(6), 0, False, False),
        (3, uid(3), 10 * MINUTE, True, None),
    ]


def test_sensor_accuracy_counts_only_checks_with_sensor_and_observed_state(report):
    checks = [
        make_check(1, 15, True),
        make_check(2, 15, False),
        make_check(3, 45, True),
        make_check(4, 45, False),
    ]
    checks += [
        make_check(4, 45, False),
        make_check(5, 15, None),
        make_check(6, 15, True, slot="silent"),
    ]
    actual = report(
        "sensor_accuracy_by_lot", slot_events=REPEATED_ENTRY_HISTORY, slot_checks=checks
    )
    assert actual == [("L1", 4, 1, 1, 0.5, pytest.approx(0.15, abs=1e-4))]


def test_availability_deduplicates_slots_per_kind(report):
    events = [event(1), event(2, "ENTRY ", slot="B2"), event(3, slot="unlisted")]
    slots = listed("A1", "A1", "B2", "C3") + listed("A1", kind="charging")
    assert report("lot_availability", slot_events=events, slots=slots) == [
        ("L1", "charging", 1, 1, 0, 0),
        ("L1", "unspecified", 3, 1, 1, 1),
    ]


def test_slot_is_marked_silent_after_more_than_72_hours(report):
    events = [
        event(1),
        event(2, time=at(microseconds=-1), slot="B2"),
        event(3, time=at(hours=72), slot="a1"),
    ]
    assert report(
        "slot_register_audit", slot_events=events, slots=listed("A1", "B2", "C3")
    ) == [
        ("L1", "A1", 1, START, "active", False),
        ("L1", "B2", 1, at(microseconds=-1), "silent", False),
        ("L1", "C3", 0, None, "never_reported", False),
        ("L1", "a1", 1, at(hours=72), "unlisted", False),
    ]


def test_alias_matching_ignores_only_case_and_padding(report):
    events = [event(1, slot=" ab", lot="l1"), event(2, slot="a b"), event(3, slot="AB")]
    actual = report(
        "slot_alias_suggestions", slot_events=events, slots=listed("aB", "AB", "AB")
    )
    assert actual == [("l1", " ab", 1, "L1", "AB", 2)]


def test_simultaneous_events_produce_net_occupancy_change(report):
    offsetting_events = history(("ENTRY", 40), ("EXIT", 55), slot="B2", first_id=20)
    tables = {
        "slot_events": REPEATED_ENTRY_HISTORY + offsetting_events,
        "slots": listed("A1", "A1"),
    }
    assert report("lot_occupancy_timeline", **tables) == [
        ("L1", at(minutes=10), 1, 1),
        ("L1", at(minutes=55), 0, -1),
        ("L1", at(minutes=60), 1, 1),
    ]
    assert report("lot_full_periods", **tables) == [
        ("L1", at(minutes=10), at(minutes=55), 45 * MINUTE, 1),
        ("L1", at(minutes=60), None, None, 1),
    ]


def test_hourly_occupancy_fills_gaps_and_excludes_zero_length_final_hour(report):
    events = history(("ENTRY", 30), ("EXIT", 135), ("EXIT", 180))
    assert report(
        "lot_hourly_occupancy", slot_events=events, slots=listed("A1", "B2")
    ) == [
        ("L1", START, 30 * MINUTE, 1.0, 2, 0.5),
        ("L1", at(hours=1), HOUR, 1.0, 2, 0.5),
        ("L1", at(hours=2), 15 * MINUTE, 0.25, 2, 0.125),
    ]


def test_daily_peak_assigns_midnight_exit_to_new_day(report):
    assert report(
        "lot_daily_peak", slot_events=history(("ENTRY", 60), ("EXIT", 48 * 60))
    ) == [
        ("L1", date(2025, 3, 29), 1, 0, at(hours=1)),
        ("L1", date(2025, 3, 30), 1, 1, at(days=1)),
        ("L1", date(2025, 3, 31), 0, 0, at(days=2)),
    ]


def test_late_events_restate_midnight_occupancy_even_if_counts_match(report):
    late_created_at = at(days=1, microseconds=1)
    events = [
        event(1, time=at(hours=1)),
        event(2, "EXIT", at(days=1), created_at=late_created_at),
        event(3, time=at(hours=2), slot="B2", created_at=late_created_at),
        event(4, time=at(hours=2), slot="C3", created_at=at(days=1)),
    ]
    assert report("occupancy_restatement", slot_events=events) == [
        ("L1", at(days=1), 2, 2, 2)
    ]


def test_weekly_demand_uses_lot_time_zone_across_dst_change(report):
    # Daylight saving time began in Berlin at 01:00 UTC on Sunday, 30 March 2025.
    events = [
        *history(("ENTRY", 25 * 60 - 1), ("ENTRY", 25 * 60), ("EXIT", 0)),
        event(9, lot="L2"),
    ]
    lots = [
        {"lot_id": "L1", "time_zone": "Europe/Berlin"},
        {"lot_id": "L2", "time_zone": "+05:00"},
    ]
    actual = report("weekly_demand_profile", slot_events=events, lots=lots)
    assert actual == [("L1", 7, 1, 1, 0.5), ("L1", 7, 3, 1, 0.5), ("L2", 6, 0, 1, 1.0)]


def test_active_slots_are_additive_across_lots_but_not_days(report):
    events = [*history(("ENTRY", 0), ("EXIT", 24 * 60)), event(9, lot="L2")]
    assert report(
        "district_traffic_rollup", slot_events=events, lots=[{"lot_id": "L1"}]
    ) == [
        ("district", "unknown", None, None, 3, 2, 2),
        ("lot", "unknown", "L1", None, 2, 1, 1),
        ("lot", "unknown", "L2", None, 1, 1, 1),
        ("lot_day", "unknown", "L1", date(2025, 3, 29), 1, 1, 1),
        ("lot_day", "unknown", "L1", date(2025, 3, 30), 1, 0, 1),
        ("lot_day", "unknown", "L2", date(2025, 3, 29), 1, 1, 1),
        ("total", None, None, None, 3, 2, 2),
    ]


def test_anomaly_score_uses_previous_seven_days_as_baseline(report):
    daily_events = [event(n, time=at(days=min(n, 7))) for n in range(11)]
    single_day_events = [event(20 + n, lot="L2") for n in range(7)]
    assert report(
        "arrival_anomaly_scores", slot_events=daily_events + single_day_events
    ) == [
        ("L1", date(2025, 4, 5), 4, 1.0, 1.0, 3.0),
        (
            "L2",
            date(2025, 4, 5),
            0,
            1.0,
            pytest.approx(6**0.5),
            pytest.approx(-(6**-0.5)),
        ),
    ]


def test_silences_are_detected_only_within_lot_active_period(report):
    # Monday to Wednesday: 15 events at 08:00, 14 at 16:00, and one each at 12:00 and 23:00.
    # Omit Tuesday 08:00 (baseline of 10 events) and Wednesday 16:00 (baseline below 10).
    hours = [
        24 * day + hour
        for day in (2, 3, 4)
        for hour in [8] * 15 + [12] + [16] * 14 + [23]
    ]
    events = [
        event(n, time=at(hours=hour))
        for n, hour in enumerate(hours)
        if hour not in (80, 112)
    ]
    new_lot_events = [event(200 + n, time=at(hours=119), lot="L2") for n in range(40)]
    outlier_events = [event(300, time=at(days=-1800), lot="L3")]
    for other_events in ([], new_lot_events + outlier_events):
        actual = report("lot_silences", slot_events=events + other_events)
        assert actual == [("L1", at(hours=72), at(hours=84), 10.0)]
