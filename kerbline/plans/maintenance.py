"""Maintenance: raw log archival, event table compaction and event retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.payloads import decode_utf8
from kerbline.functions.times import timestamp_literal, utc_date
from kerbline.operators.rows import get_time_range
from kerbline.operators.slots import get_latest_events
from kerbline.plans.loading import copy_to_scratch_table
from kerbline.schemas import (
    LOG_ORDER,
    LOG_RECORD_SCHEMA,
    STORED_EVENT_SCHEMA,
    STRING,
    columns,
)
from kerbline.scratch import materialize, scratch_path
from kerbline.sources.tables import read_table
from kerbline.storage.event_table import EventTable
from kerbline.storage.keyed import DailyTable, record_table

RETENTION = timedelta(days=14)


def archive_log(records: DataFrame, path: str) -> DataFrame:
    """Append log records, as bytes and as text, to a date-partitioned archive and return it.

    Records that are already archived are skipped. The directory can be read back as a log.
    """
    archive = record_table(
        records.sparkSession, path, columns(LOG_RECORD_SCHEMA, json_string=STRING)
    )
    archive.insert_absent(
        records.withColumn("json_string", decode_utf8(F.col("payload")))
    )
    return archive.read()


def compact(table: EventTable) -> DataFrame:
    """Compact the table into a few files per event date, and return a daily summary.

    ``late_events`` counts the rows that were inserted on a day after their event date.
    """
    table.rewrite()
    return (
        table.read_annotated()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("event_id").alias("distinct_ids"),
            F.count_distinct("lot_id").alias("lots"),
            F.count_if(utc_date("created_at") > F.col("event_date")).alias(
                "late_events"
            ),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def archive_old_events(
    table: EventTable, archive_path: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Archive events more than ``retention`` older than the latest, and return a per-lot report.

    Each slot's latest event is retained regardless of age, because it holds the slot's state. The
    table still deduplicates against archived ids. The archive is written before rows are removed,
    so a run that is interrupted at any point loses no data and is completed by the next run.
    """
    archive = DailyTable(
        table.spark,
        archive_path,
        STORED_EVENT_SCHEMA,
        ["event_id"],
        "event_time",
        "event_date",
    )
    cutoff = timestamp_literal(
        get_time_range(table.read()).last - retention // timedelta(microseconds=1)
    )
    is_expired = F.col("event_time") < cutoff

    def archive_expired(events: DataFrame) -> DataFrame:
        expired = events.where(is_expired)
        latest_ids = materialize(
            get_latest_events(events).where(is_expired).select("event_id")
        )
        archive.insert_absent(expired.join(latest_ids, "event_id", "left_anti"))
        return events.where(~is_expired).unionByName(
            expired.join(latest_ids, "event_id", "left_semi")
        )

    table.rewrite(keep=archive_expired)
    return _build_retention_report(table.read(), archive.read(), is_expired)


def _build_retention_report(
    live: DataFrame, archived: DataFrame, is_expired: Column
) -> DataFrame:
    is_live = F.col("is_live")
    return (
        live.select("lot_id", "event_time", F.lit(True).alias("is_live"))
        .union(archived.select("lot_id", "event_time", F.lit(False)))
        .groupBy("lot_id")
        .agg(
            F.count_if(is_live).alias("live_events"),
            F.count_if(~is_live).alias("archived_events"),
            F.count_if(is_live & is_expired).alias("kept_for_state"),
            F.min(F.when(is_live, F.col("event_time"))).alias("oldest_live"),
        )
    )


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log by date and return each archived record with its decoded payload."""
    archive = archive_log(
        read_table(spark, data_dir, "event_log"), scratch_path(spark, "archive")
    )
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return archive.select(
        *LOG_ORDER, "log_time", "log_date", "json_string", payload_bytes
    )


def event_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events older than 14 days from a copy of the event table and report per lot."""
    table = EventTable(spark, copy_to_scratch_table(spark, data_dir))
    return archive_old_events(table, scratch_path(spark, "archive"))
