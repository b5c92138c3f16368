"""Lenient log parsing that produces one status row per record, even if it is malformed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.payloads import parse_json_lenient
from kerbline.functions.times import parse_timestamp_lenient
from kerbline.operators.rows import with_expensive_columns
from kerbline.schemas import SLOT_KEY, STATUS_ROW_SCHEMA, WIRE_FIELDS


def status_rows(records: DataFrame, strict_time: bool = False) -> DataFrame:
    """Parse batch or streaming log records into status rows with an event time and occupied flag.

    Fields keep their raw values and are null if the payload cannot be parsed. An invalid timestamp
    gives a null ``event_timestamp``, or with ``strict_time`` fails the query with an error that
    identifies the record.
    """
    raw_fields = F.col("_sent")
    event_time = parse_timestamp_lenient(raw_fields["timestamp"])
    if strict_time:
        error_message = F.format_string(
            "Unreadable event time '%s' in partition %d at offset %d",
            raw_fields["timestamp"],
            "log_partition",
            "log_offset",
        )
        event_time = F.coalesce(
            event_time,
            F.when(raw_fields["timestamp"].isNotNull(), F.raise_error(error_message)),
        )
    parsed_df = with_expensive_columns(
        records.withColumn("_sent", parse_json_lenient(F.col("payload"), WIRE_FIELDS)),
        **{name: raw_fields[name] for name in WIRE_FIELDS},
        event_timestamp=event_time,
    )
    return (
        parsed_df.withColumn("occupied", is_entry())
        .withColumnsRenamed(
            {
                "log_offset": "offset",
                "log_partition": "partition",
                "log_time": "kafka_timestamp",
            }
        )
        .select(*STATUS_ROW_SCHEMA.names)
    )


def get_slot_status_rows(records: DataFrame) -> DataFrame:
    """Return status rows with a non-null slot key and timestamp, as only these can change state."""
    return status_rows(records).dropna(subset=[*SLOT_KEY, "event_timestamp"])
