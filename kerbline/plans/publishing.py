"""Publish new sensor signals to the log and replay stored events for new consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.times import format_iso_timestamp
from kerbline.operators.encoding import (
    decode_events,
    encode_events,
    with_event_id_and_timestamp,
)
from kerbline.operators.joins import semi_join
from kerbline.schemas import LONG, STRING, WIRE_FIELDS, columns
from kerbline.scratch import scratch_path
from kerbline.sources.logs import FolderLog, Log
from kerbline.sources.tables import read_signals, read_table
from kerbline.storage.keyed import KeyedTable

STAMPED_SIGNAL = columns(signal_id=LONG, **dict.fromkeys(WIRE_FIELDS, STRING))


def publish_signals(
    signals: DataFrame, log: Log, outbox_path: str, now: datetime | None = None
) -> DataFrame:
    """Assign each signal an event ID and timestamp, then publish and return the resulting events.

    Signals are not validated. IDs and timestamps are written to the outbox before publishing, so
    a retry sends identical events, which are deduplicated on ingestion.
    """
    outbox = KeyedTable(
        signals.sparkSession, outbox_path, STAMPED_SIGNAL, ["signal_id"]
    )
    outbox_existed = outbox.folder.exists()
    outbox.insert_absent(with_event_id_and_timestamp(signals, now))
    events = outbox.read()
    if outbox_existed:
        events = semi_join(events, signals.select("signal_id"))
    log.publish(encode_events(events))
    return events


def republish(events: DataFrame, log: Log) -> None:
    """Publish stored events to a log with their original IDs and timestamps."""
    log.publish(
        encode_events(
            events.withColumn("timestamp", format_iso_timestamp("event_time"))
        )
    )


def publish_events(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Publish pending signals to a new log and return the events decoded from that log."""
    log = FolderLog(scratch_path(spark, "log"))
    signals = read_signals(spark, data_dir)
    events = publish_signals(signals, log, scratch_path(spark, "outbox"), now)
    decoded = decode_events(log.read(spark)).join(
        events.select("event_id", "signal_id"), "event_id"
    )
    return decoded.select(*STAMPED_SIGNAL.names, "payload")


def republish_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events to a new log as JSON and return the events decoded from that log."""
    log = FolderLog(scratch_path(spark, "log"))
    republish(read_table(spark, data_dir, "slot_events"), log)
    return decode_events(log.read(spark))
