"""A small synthetic dataset with a high proportion of edge cases.

Timestamps fall on a coarse grid, so events tie and land exactly on hours, midnights and thresholds.
Keys are skewed: one slot and one id hold a third of their tables' rows. Many payloads are
deliberately corrupted.
"""

import json
import random
from datetime import timedelta, timezone

from kerbline.schemas import GROUP_COMMIT_SCHEMA
from tests.support import at, event, record, uid, make_wire_event, write_tables

LOTS = ["L1", "L1 ", "l1", "", "Süd 🅿", "￮", "unlisted"]
SLOTS = ["A1", "a1", "", "7", "🅿" * 50]
EVENT_TYPES = ["ENTRY"] * 6 + ["EXIT"] * 4 + ["FAULT", "entry", "ENTRY ", ""]
TIME_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, 0, 0, 1, -1, 60_000_000, 60_000_001)
]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)

    def random_timestamp(first_day, days):
        return at(days=first_day, minutes=30 * rng.randrange(48 * days)) + rng.choice(
            TIME_OFFSETS
        )

    def random_slot_key():
        if rng.random() < 1 / 3:
            return "L1", "A1"
        return rng.choice(LOTS), rng.choice(SLOTS)

    events = []
    event_numbers = rng.sample(range(1, 2000), 500)
    for number in event_numbers:
        lot, slot = random_slot_key()
        event_time = (
            random_timestamp(-9, 11)
            if number % 7
            else at(days=number % 3 - 2) + rng.choice(TIME_OFFSETS)
        )
        delay = rng.choice([0, 0, 5, 10, 30, 31, 24 * 60, 9000, -40, None])
        created_at = None if delay is None else event_time + timedelta(minutes=delay)
        events.append(
            event(number, rng.choice(EVENT_TYPES), event_time, slot, lot, created_at)
        )
    events.append(event(3000, "EXIT", at(days=-20), "only exits", "quiet"))
    events.append(event(3001, "ENTRY", at(days=-19), "left behind", "quiet"))
    events.append(event(3002, "ENTRY", at(days=-18), "left behind", "quiet"))

    log, offsets = [], {0: 2**32, 1: 65_500, 5: 0}
    for _ in range(500):
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 9 + [4])
        lot, slot = random_slot_key()
        event_time = random_timestamp(0, 2)
        number = 0 if rng.random() < 1 / 3 else rng.randrange(1500, 2500)
        event_type = rng.choice(EVENT_TYPES)
        if rng.random() < 0.2:
            stored_event = rng.choice(events)
            number = int(stored_event["event_id"].replace("-", ""), 16)
            slot, lot, event_type, event_time = list(stored_event.values())[1:5]
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -420])))
        payload = make_wire_event(
            number,
            event_type=event_type,
            timestamp=event_time.astimezone(tz).isoformat(),
            slot_id=slot,
            lot_id=lot,
        )
        log_time = event_time + timedelta(
            minutes=rng.choice([0, 0, 0, 10, 11, 600, -5])
        )
        log.append(
            record(
                offsets[partition],
                _maybe_corrupt_payload(payload, rng),
                partition,
                log_time,
            )
        )

    inactive_lot_events = [
        event(3100 + n, "EXIT", at(days=-3, hours=n), lot="gone") for n in range(10)
    ]
    return write_tables(
        data_dir,
        slot_events=events + inactive_lot_events,
        event_log=log,
        group_offsets=_make_commits(),
        outgoing_signals=[
            {
                "signal_id": number,
                "event_type": rng.choice(
                    [*EVENT_TYPES, None, "CALIBRATION", "ENTRY" + " " * 9]
                ),
                "slot_id": rng.choice([*SLOTS, None, 'a "b"\\\n', "x" * 2000]),
                "lot_id": rng.choice([*LOTS, None]),
            }
            for number in range(80)
        ],
        manual_rows=[
            {
                "row_no": number,
                "event_id": rng.choice(
                    [
                        uid(0),
                        uid(number),
                        uid(number // 3).upper(),
                        uid(event_numbers[0]),
                        "no",
                        None,
                    ]
                ),
                "slot_id": rng.choice([*SLOTS, None, "A" + " " * 60]),
                "lot_id": rng.choice([*LOTS, "x" * 51]),
                "event_type": rng.choice([*EVENT_TYPES, None]),
                "event_time": rng.choice(
                    [random_timestamp(0, 1).isoformat()] * 5
                    + ["2025-03-30", "2025-02-30", None]
                ),
                "created_at": rng.choice([None, at()]),
            }
            for number in rng.sample(range(120), 120)
        ],
        lots=_make_lots(rng),
        slots=[
            {
                "lot_id": rng.choice([*LOTS[:-1], "silent"]),
                "slot_id": rng.choice([*SLOTS, "spare"]),
                "slot_kind": rng.choice(["standard", "charging", "unspecified", None]),
            }
            for _ in range(24)
        ],
        slot_checks=_make_checks(rng, events),
    )


def _maybe_corrupt_payload(payload, rng):
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    variants = [
        None,
        "",
        "42",
        text[: rng.randrange(len(text))],
        f"[{text}]",
        f"{text} crc=1",
        f"{text}]",
        text.replace('"', "'"),
        text.encode().replace(b'"lot_id": "', b'"lot_id": "\xff'),
        text.replace('"slot_id"', '"Slot_Id"'),
        text.replace(
            "{", '{"slot_id": null, "extra": [1, {"lot_id": "x"}], "extra": true, ', 1
        ),
        payload | {"slot_id": 7},
        payload | {"event_type": None},
        payload | {"event_type": "ENTRY" + " " * 9},
        payload | {"event_id": "{" + payload["event_id"].upper() + "}"},
        payload | {"event_id": f" {payload['event_id']}\n"},
        payload | {"timestamp": "2025-03-30T24:00:00Z"},
        payload | {"timestamp": "2025-03-30"},
        payload | {"lot_id": "x" * 51},
    ]
    return rng.choice(variants) if rng.random() < 0.3 else text


def _make_commits():
    commits = [
        ("table-writer", 0, 2**32 + 200, at(hours=1)),
        ("table-writer", 0, 2**32 + 90, at(hours=2)),
        ("table-writer", 0, 2**32 + 80, at(hours=2)),
        ("table-writer", 1, 65_536, at()),
        ("table-writer", 1, 65_536, at()),
        ("table-writer", 9, 5, at()),
        ("Table-Writer", 5, 50, at()),
        ("audit", 0, 12, at()),
        ("audit", 1, 10**9, at()),
        ("elsewhere", 8, 1, at()),
    ]
    return [
        dict(zip(GROUP_COMMIT_SCHEMA.names, commit, strict=True)) for commit in commits
    ]


def _make_lots(rng):
    """Build lots around the antimeridian, plus some with polar, invalid or missing coordinates."""
    time_zones = [
        "Europe/Vienna",
        "Asia/Kathmandu",
        "europe/vienna",
        "+02:00",
        None,
        "America/Denver",
    ]
    coordinates = [
        (10 + rng.uniform(0, 0.012), (359.994 + rng.uniform(0, 0.012)) % 360 - 180)
        for _ in range(24)
    ]
    coordinates += [coordinates[0], (90.0, 0.0), (89.999, 120.0)]
    coordinates += [(91.0, 0.0), (None, 1.0), (float("nan"), 0.0)]
    lot_ids = LOTS[:-1] + [f"spare {n}" for n in range(len(coordinates))]
    return [
        {
            "lot_id": lot_ids[n],
            "district": rng.choice(["north", "unknown", None]),
            "time_zone": time_zones[n % len(time_zones)],
            "latitude": latitude,
            "longitude": longitude,
        }
        for n, (latitude, longitude) in enumerate(coordinates)
    ]


def _make_checks(rng, events):
    checks = [
        {
            "check_id": number - 5,
            "lot_id": rng.choice([base_event["lot_id"]] * 8 + ["nowhere", None]),
            "slot_id": rng.choice([base_event["slot_id"]] * 9 + [None]),
            "checked_at": rng.choice(
                [base_event["event_time"] + n for n in TIME_OFFSETS] + [None]
            ),
            "seen_occupied": rng.choice([True, False, None]),
            "sensor_faulty": rng.choice([True, False, None]),
        }
        for number, base_event in enumerate(rng.sample(events, 90))
    ]
    return checks + checks[:10]
