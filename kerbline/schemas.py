"""Explicit schemas for log records, wire events and tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# Fields of a wire event, in serialization order.
WIRE_FIELDS = ("event_id", "event_type", "timestamp", "slot_id", "lot_id")

# Maximum length, in characters, of the event table's string columns.
MAX_FIELD_LENGTHS = {"slot_id": 50, "lot_id": 50, "event_type": 10}

# Slots need a composite key because slot_id is not unique across lots.
SLOT_KEY = ["lot_id", "slot_id"]
EVENT_ORDER = ["event_time", "event_id"]
LOG_ORDER = ["log_partition", "log_offset"]
ARRIVAL_ORDER = ["log_time", *LOG_ORDER]

LOG_POSITION_SCHEMA = columns(log_partition=LONG, log_offset=LONG)
LOG_RECORD_SCHEMA = columns(LOG_POSITION_SCHEMA, log_time=TIMESTAMP, payload=BINARY)
# A record in the relayed log, with its original partition and offset from the raw log.
KEYED_RECORD_SCHEMA = columns(
    LOG_RECORD_SCHEMA, record_key=STRING, origin_partition=LONG, origin_offset=LONG
)
EVENT_VALUES_SCHEMA = columns(
    event_id=STRING,
    slot_id=STRING,
    lot_id=STRING,
    event_type=STRING,
    event_time=TIMESTAMP,
)
STORED_EVENT_SCHEMA = columns(EVENT_VALUES_SCHEMA, created_at=TIMESTAMP)
GROUP_COMMIT_SCHEMA = columns(
    group_id=STRING, log_partition=LONG, next_offset=LONG, committed_at=TIMESTAMP
)
STATUS_ROW_SCHEMA = columns(
    event_id=STRING,
    event_type=STRING,
    slot_id=STRING,
    lot_id=STRING,
    timestamp=STRING,
    offset=LONG,
    partition=LONG,
    kafka_timestamp=TIMESTAMP,
    event_timestamp=TIMESTAMP,
    occupied=BOOLEAN,
)

INPUT_TABLE_SCHEMAS = {
    "slot_events": STORED_EVENT_SCHEMA,
    "event_log": LOG_RECORD_SCHEMA,
    "group_offsets": GROUP_COMMIT_SCHEMA,
    "outgoing_signals": columns(
        signal_id=LONG, event_type=STRING, slot_id=STRING, lot_id=STRING
    ),
    "manual_rows": columns(
        row_no=LONG,
        event_id=STRING,
        slot_id=STRING,
        lot_id=STRING,
        event_type=STRING,
        event_time=STRING,
        created_at=TIMESTAMP,
    ),
    "lots": columns(
        lot_id=STRING,
        district=STRING,
        time_zone=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "slots": columns(lot_id=STRING, slot_id=STRING, slot_kind=STRING),
    "slot_checks": columns(
        check_id=LONG,
        lot_id=STRING,
        slot_id=STRING,
        checked_at=TIMESTAMP,
        seen_occupied=BOOLEAN,
        sensor_faulty=BOOLEAN,
    ),
}
