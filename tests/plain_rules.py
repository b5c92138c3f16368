"""Pure-Python reference implementation of record validation, used to verify the Spark version."""

import json
import re
import uuid
from datetime import UTC, datetime

KEYS = ("event_id", "event_type", "timestamp", "slot_id", "lot_id")
MAX_FIELD_LENGTHS = {"slot_id": 50, "lot_id": 50, "event_type": 10}
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?"


def _reject_constant(constant):
    raise ValueError(f"{constant} is not standard JSON")


class RawNumber(str):
    """A JSON number preserved as its original text."""


DECODER = json.JSONDecoder(
    parse_constant=_reject_constant, parse_int=RawNumber, parse_float=RawNumber
)


def validate_payload(payload):
    """Return the values to store for a valid payload, or the rejection reason otherwise."""
    try:
        parsed = DECODER.decode((payload or b"").decode())
    except ValueError:
        return "malformed_json"
    return validate_object(parsed) if isinstance(parsed, dict) else "not_object"


def validate_object(raw_event):
    if any(key not in raw_event for key in KEYS):
        return "missing_key"
    fields = {
        key: _to_text(raw_event[key]) for key in KEYS if raw_event[key] is not None
    }
    if "event_id" in fields and _parse_uuid(fields["event_id"]) is None:
        return "bad_uuid"
    if "timestamp" in fields and _parse_timestamp(fields["timestamp"]) is None:
        return "bad_timestamp"
    if any(
        len(fields.get(name, "").rstrip(" ")) > limit
        for name, limit in MAX_FIELD_LENGTHS.items()
    ):
        return "too_long"
    if len(fields) < len(KEYS):
        return "null_value"
    return {
        "event_id": _parse_uuid(fields["event_id"]),
        **{name: fields[name][:limit] for name, limit in MAX_FIELD_LENGTHS.items()},
        "event_time": _parse_timestamp(fields["timestamp"]),
    }


def _to_text(value):
    return str(value) if isinstance(value, str) else _to_json(value)


def _to_json(value):
    if isinstance(value, list):
        return f"[{','.join(map(_to_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        value if isinstance(value, RawNumber) else json.dumps(value, ensure_ascii=False)
    )


def _parse_uuid(text):
    groups = (text[1:-1] if text[:1] + text[-1:] == "{}" else text).split("-")
    has_valid_groups = all(re.fullmatch("([0-9a-fA-F]{4})+", group) for group in groups)
    hex_digits = "".join(groups)
    return (
        str(uuid.UUID(hex_digits))
        if has_valid_groups and len(hex_digits) == 32
        else None
    )


def _parse_timestamp(text):
    if not re.fullmatch(TIMESTAMP_PATTERN, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
