"""Serialise signals and stored events to the JSON wire format."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.payloads import parse_json_strict, decode_utf8
from kerbline.functions.times import format_iso_timestamp, job_clock
from kerbline.operators.rows import with_expensive_columns
from kerbline.schemas import WIRE_FIELDS


def with_event_id_and_timestamp(
    signals: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Add a random UUIDv4 ``event_id`` and a ``timestamp`` from the job clock to each row.

    Materialise the result before reusing it, because the IDs depend on the order rows are read in.
    """
    return signals.withColumns(
        {
            "event_id": F.expr("uuid()"),
            "timestamp": format_iso_timestamp(job_clock(clock)),
        }
    )


def to_json_payload() -> Column:
    """Serialise a row as UTF-8 JSON, with the wire fields in order and explicit nulls."""
    return F.to_json(F.struct(*WIRE_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each event as a ``payload``; see :func:`to_json_payload`."""
    return events.select(to_json_payload().alias("payload"))


def decode_events(records: DataFrame) -> DataFrame:
    """Decode :func:`encode_events` output into the raw wire fields and ``payload`` as text."""
    decoded = records.select(decode_utf8(F.col("payload")).alias("payload"))
    parsed = with_expensive_columns(
        decoded, sent=parse_json_strict(F.col("payload"), WIRE_FIELDS)
    )
    return parsed.select("sent.*", "payload")
