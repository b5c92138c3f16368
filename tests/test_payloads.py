"""Test strict and lenient payload parsing. Corrupted payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from kerbline.functions.payloads import get_json_field_types
from kerbline.operators.status import status_rows
from kerbline.operators.validation import validate_records, verdicts
from kerbline.schemas import EVENT_VALUES_SCHEMA, LOG_RECORD_SCHEMA
from tests.plain_rules import validate_payload
from tests.support import (
    START,
    at,
    make_df,
    record,
    collect_rows,
    uid,
    collect_sorted_values,
    make_wire_event,
)

VALID_PAYLOAD = json.dumps(make_wire_event())
ID = "0a1b2c3d-0000-4000-8000-00000000beef"
UNPARSED_STATUS = {
    "event_id": None,
    "slot_id": None,
    "event_timestamp": None,
    "occupied": False,
}
PARSED_STATUS = {
    "event_id": uid(1),
    "slot_id": "A1",
    "event_timestamp": START,
    "occupied": True,
}


def with_member(member):
    return f"{VALID_PAYLOAD[:-1]}, {member}}}"


# Each case is (payload, rejection reason or subset of stored values, subset of status values).
CASES = {
    "plain": (VALID_PAYLOAD, {"event_id": uid(1), "event_time": START}, PARSED_STATUS),
    "null payload": (None, "malformed_json", UNPARSED_STATUS),
    "empty payload": ("", "malformed_json", UNPARSED_STATUS),
    "blank payload": (" \n", "malformed_json", UNPARSED_STATUS),
    "cut off": (VALID_PAYLOAD[:-1], "malformed_json", UNPARSED_STATUS),
    "blanks around": (f" \n{VALID_PAYLOAD}\t", {}, PARSED_STATUS),
    "single quotes": (VALID_PAYLOAD.replace('"', "'"), "malformed_json", PARSED_STATUS),
    "trailing text": (f"{VALID_PAYLOAD} junk", "malformed_json", PARSED_STATUS),
    "trailing bracket": (f"{VALID_PAYLOAD}]", "malformed_json", PARSED_STATUS),
    "two objects": (
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        "malformed_json",
        PARSED_STATUS,
    ),
    "trailing comma": (with_member(""), "malformed_json", UNPARSED_STATUS),
    "not a number": (with_member('"battery": NaN'), "malformed_json", UNPARSED_STATUS),
    "byte order mark": (f"\ufeff{VALID_PAYLOAD}", "malformed_json", UNPARSED_STATUS),
    "bad byte": (
        VALID_PAYLOAD.encode().replace(b"A1", b"A\xff"),
        "malformed_json",
        {"slot_id": "A\ufffd"},
    ),
    "array": (f"[{VALID_PAYLOAD}]", "not_object", UNPARSED_STATUS),
    "number": ("42", "not_object", UNPARSED_STATUS),
    "json null": ("null", "not_object", UNPARSED_STATUS),
    "empty string": ('""', "not_object", UNPARSED_STATUS),
    "object in a string": (json.dumps(VALID_PAYLOAD), "not_object", UNPARSED_STATUS),
    "empty object": ("{}", "missing_key", UNPARSED_STATUS),
    "miscased key": (
        VALID_PAYLOAD.replace("slot_id", "Slot_Id"),
        "missing_key",
        {"slot_id": None},
    ),
    "escaped key": (
        VALID_PAYLOAD.replace("slot_id", "slot\\u005fid"),
        {"slot_id": "A1"},
        PARSED_STATUS,
    ),
    "extra keys": (
        with_member('"more": {"slot_id": [1]}'),
        {"slot_id": "A1"},
        PARSED_STATUS,
    ),
    "key like the parser's": (with_member('"_unreadable": "x"'), {}, PARSED_STATUS),
    "huge extra value": (make_wire_event(photo="x" * 100_000), {}, PARSED_STATUS),
    "deep extra value": (
        with_member(f'"deep": {"[" * 2000}{"]" * 2000}'),
        {},
        PARSED_STATUS,
    ),
    "repeated key": (
        with_member('"slot_id": "B2"'),
        {"slot_id": "B2"},
        {"slot_id": "B2"},
    ),
    "repeated as null": (
        with_member('"slot_id": null'),
        "null_value",
        {"slot_id": None},
    ),
    "null type": (make_wire_event(event_type=None), "null_value", {"occupied": False}),
    "null id": (make_wire_event(event_id=None), "null_value", {"event_id": None}),
    "number as slot": (make_wire_event(slot_id=7), {"slot_id": "7"}, {"slot_id": "7"}),
    **{
        f"{text} as slot": (
            with_member(f'"slot_id" : {text}'),
            *[{"slot_id": text}] * 2,
        )
        for text in ("1.50", "1e2", "-0", "1E400", '[1.50,{"a":-0,"1.0":"2.0"}]')
    },
    "62-character number": (with_member(f'"slot_id": 1.{"0" * 60}'), "too_long", {}),
    "number as key": (
        with_member('"a": 1.5, 2.5: 1'),
        "malformed_json",
        UNPARSED_STATUS,
    ),
    "leading zero": (
        with_member('"a": 1.5, "b": 01.5'),
        "malformed_json",
        UNPARSED_STATUS,
    ),
    "number after single quotes": (
        """{'a': '"1.0', 'slot_id': 1.50}""",
        "malformed_json",
        {"slot_id": "1.50"},
    ),
    "huge key": (
        with_member(f'"{"k" * 50_001}": 1, "lot_id": 2.0'),
        {"lot_id": "2.0"},
        PARSED_STATUS,
    ),
    "huge nested key": (
        with_member(f'"a": {{"{"é" * 50_001}": 1}}'),
        {},
        PARSED_STATUS,
    ),
    "huge key alone": (f'{{"{"k" * 50_001}": 1}}', "missing_key", UNPARSED_STATUS),
    "bad escape in a huge key": (
        with_member(f'"{"k" * 50_001}\\x": 1'),
        "malformed_json",
        UNPARSED_STATUS,
    ),
    "flag as slot": (
        make_wire_event(slot_id=True),
        {"slot_id": "true"},
        {"slot_id": "true"},
    ),
    "empty slot": (make_wire_event(slot_id=""), {"slot_id": ""}, {"slot_id": ""}),
    "50 wide characters": (
        make_wire_event(slot_id="🅿" * 50),
        {"slot_id": "🅿" * 50},
        {},
    ),
    "51 characters": (
        make_wire_event(lot_id="é" * 51),
        "too_long",
        {"lot_id": "é" * 51},
    ),
    "excess tab": (make_wire_event(lot_id="x" * 50 + "\t"), "too_long", {}),
    "excess spaces": (
        make_wire_event(event_type="ENTRY" + " " * 7),
        {"event_type": "ENTRY" + " " * 5},
        {"occupied": False},
    ),
    "lower-case type": (
        make_wire_event(event_type="entry"),
        {"event_type": "entry"},
        {"occupied": False},
    ),
    "upper-case id": (
        make_wire_event(event_id=ID.upper()),
        {"event_id": ID},
        {"event_id": ID.upper()},
    ),
    "bare id": (make_wire_event(event_id=ID.replace("-", "")), {"event_id": ID}, {}),
    "braced id": (make_wire_event(event_id=f"{{{ID}}}"), {"event_id": ID}, {}),
    "id in fours": (
        make_wire_event(event_id=f"{ID[:4]}-{ID[4:]}"),
        {"event_id": ID},
        {},
    ),
    "one brace": (make_wire_event(event_id=f"{{{ID}"), "bad_uuid", {}),
    "31 digits": (make_wire_event(event_id=ID[:-1]), "bad_uuid", {}),
    "line break after id": (
        make_wire_event(event_id=f"{ID}\n"),
        "bad_uuid",
        {"event_id": f"{ID}\n"},
    ),
    "bad id outranks null": (
        make_wire_event(event_id="no", lot_id=None),
        "bad_uuid",
        {},
    ),
    "half-hour offset": (
        make_wire_event(timestamp="2025-03-29T05:30:00+05:30"),
        {"event_time": START},
        PARSED_STATUS,
    ),
    "no offset": (
        make_wire_event(timestamp="2025-03-29 00:00:00"),
        {"event_time": START},
        PARSED_STATUS,
    ),
    "date alone": (
        make_wire_event(timestamp="2025-03-29"),
        {"event_time": START},
        PARSED_STATUS,
    ),
    "nanoseconds": (
        make_wire_event(timestamp="2025-03-29T00:00:00.000001999Z"),
        {"event_time": at(microseconds=1)},
        {"event_timestamp": at(microseconds=1)},
    ),
    "before the epoch": (
        make_wire_event(timestamp="1969-12-31T23:59:59.5Z"),
        {"event_time": datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)},
        {},
    ),
    "offset without colon": (
        make_wire_event(timestamp="2025-03-29T01:00:00+0100"),
        "bad_timestamp",
        PARSED_STATUS,
    ),
    "impossible date": (
        make_wire_event(timestamp="2025-02-30"),
        "bad_timestamp",
        {"event_timestamp": None},
    ),
    "epoch seconds": (
        make_wire_event(timestamp=1743206400),
        "bad_timestamp",
        {"event_timestamp": None},
    ),
    "clock alone": (
        make_wire_event(timestamp="10:00:00"),
        "bad_timestamp",
        {"event_timestamp": None},
    ),
    "word as time": (
        make_wire_event(timestamp="now"),
        "bad_timestamp",
        {"event_timestamp": None},
    ),
}


def make_log_df(spark, payloads):
    return make_df(
        spark,
        [record(n, payload) for n, payload in enumerate(payloads)],
        LOG_RECORD_SCHEMA,
    )


@pytest.fixture(scope="module")
def readings(spark):
    log_df = make_log_df(spark, [payload for payload, _, _ in CASES.values()])
    strict_rows = collect_rows(validate_records(log_df).orderBy("log_offset"))
    lenient_rows = collect_rows(status_rows(log_df).orderBy("offset"))
    return dict(zip(CASES, zip(strict_rows, lenient_rows, strict=True), strict=True))


@pytest.mark.parametrize("name", CASES)
def test_strict_and_lenient_parsing(readings, name):
    _, outcome, expected_lenient = CASES[name]
    strict_row, lenient_row = readings[name]
    expected_strict = (
        {"reason": outcome} if isinstance(outcome, str) else {"reason": None, **outcome}
    )
    assert {column: strict_row[column] for column in expected_strict} == expected_strict
    assert {
        column: lenient_row[column] for column in expected_lenient
    } == expected_lenient


def test_fuzzed_payload_validation_matches_python_reference(spark):
    rng = random.Random(1)
    seed_payloads = [
        VALID_PAYLOAD,
        with_member('"more": [1.5e3, {"a": null}, "x\\n"]'),
        "[1, true]",
        '"a"',
        "0",
    ]
    seed_payloads.append(with_member('"slot_id": -10.50e0, "lot_id": [0.10]'))
    snippets = [*"{}[]\",:\\' 0-.eE\n\x00\x0cé", "", "", "null", "/**/", '"lot_id": 5,']

    def make_fuzzed_payload():
        text = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(snippets) + text[pos + rng.randint(0, 2) :]
        return text

    seen_reasons = set()
    for row in collect_rows(
        validate_records(
            make_log_df(spark, [make_fuzzed_payload() for _ in range(20_000)])
        )
    ):
        actual = row["reason"] or {
            name: row[name] for name in EVENT_VALUES_SCHEMA.names
        }
        assert actual == validate_payload(row["payload"]), row["payload"]
        seen_reasons.add(row["reason"])
    assert seen_reasons > {
        None,
        "not_object",
        "missing_key",
        "bad_uuid",
        "bad_timestamp",
    }


def test_nul_character_is_rejected_only_when_disallowed(spark):
    log_df = make_log_df(spark, [make_wire_event(slot_id="A\0")])
    assert collect_sorted_values(verdicts(log_df), "reason") == [None]
    assert collect_sorted_values(verdicts(log_df, allow_nul=False), "reason") == [
        "nul_in_text"
    ]


def test_json_field_types_distinguish_strings_from_other_types(spark):
    text = r'{"a": "7", "b": 7, "c": "{", "d": {"e": 1}, "f": [], "g": 1, "\u0067": null, "": true}'
    field_types_df = spark.range(1).select(F.inline(get_json_field_types(F.lit(text))))
    assert collect_sorted_values(field_types_df, "json_key", "value_kind") == [
        ("", "boolean"),
        ("a", "string"),
        ("b", "number"),
        ("c", "string"),
        ("d", "object"),
        ("f", "array"),
        ("g", "null"),
    ]
