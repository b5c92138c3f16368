"""Subcommand handlers. Each opens the log and tables given in its arguments and runs a job."""

import json
from argparse import Namespace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbline.catalog import reports
from kerbline.operators.validation import valid_records
from kerbline.plans import loading, maintenance, publishing, recovery
from kerbline.schemas import INPUT_TABLE_SCHEMAS
from kerbline.storage.database import Database, DatabaseEventTable
from kerbline.storage.event_table import EventStore, EventTable, LineageTrackingStore
from kerbline.storage.keyed import quarantine_table
from kerbline.storage.revised import BatchTable
from kerbline.streaming import (
    confirmation,
    ingest,
    live_state,
    relay,
    status,
    stays,
    summaries,
    windows,
)

LIVE_VIEWS = {
    "status-archive": status.start_status_archive,
    "distinct-events": status.start_distinct_events,
    "window-counts": windows.start_window_counts,
    "sliding-arrivals": windows.start_sliding_arrivals,
    "reject-rates": windows.start_reject_rates,
    "feed-sessions": windows.start_feed_sessions,
    "slot-states": live_state.start_slot_states,
    "completed-stays": stays.start_completed_stays,
}


def set_up(spark: SparkSession, args: Namespace) -> None:
    """Create the event table with its seed row if it does not exist."""
    loading.set_up_table(spark, _store(spark, args))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Assign each signal an id and a timestamp, and publish it to the log."""
    signals_df = _read(spark, args.signals, "outgoing_signals")
    publishing.publish_signals(signals_df, args.log, args.outbox)


def show_status(spark: SparkSession, args: Namespace) -> None:
    """Print log records as events with an occupied flag."""
    status.start_status_job(
        spark,
        args.log,
        start=args.start,
        strict_time=args.strict_time,
        **_get_streaming_options(args),
    ).awaitTermination()


def ingest_log(spark: SparkSession, args: Namespace) -> None:
    """Stream valid, deduplicated events from the log into the event table and commit offsets."""
    table = _store(spark, args)
    quarantine = quarantine_table(spark, args.quarantine)
    commits_path = args.commit_to or f"{args.checkpoint}/group_offsets"
    consumer_group = ingest.ReaderGroup(spark, commits_path, args.group)
    if args.take_over:
        consumer_group.take_over(_read(spark, args.take_over, "group_offsets"))
    callbacks = []
    if args.progress:
        table = LineageTrackingStore(spark, table, f"{args.checkpoint}/origins")
        progress_table = BatchTable(spark, args.progress, ingest.PROGRESS)
        callbacks.append(ingest.progress_recorder(progress_table, table, quarantine))
    ingest.start_ingest(
        spark,
        args.log,
        table,
        quarantine,
        group=consumer_group,
        after_batch=callbacks,
        **_get_streaming_options(args),
    ).awaitTermination()


def relay_log(spark: SparkSession, args: Namespace) -> None:
    """Forward valid log records to a log keyed by slot."""
    quarantine = quarantine_table(spark, args.quarantine)
    relay.start_relay(
        spark,
        args.log,
        args.to,
        quarantine,
        partitions=args.partitions,
        **_get_streaming_options(args),
    ).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load the entire log into the event table in one batch."""
    store = _store(spark, args)
    loading.load_records(
        args.log.read(spark), store, quarantine_table(spark, args.quarantine)
    )


def insert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert manually entered rows, enforcing table constraints, and report each row's outcome."""
    manual_rows_df = _read(spark, args.rows, "manual_rows")
    return loading.insert_rows(manual_rows_df, _store(spark, args))


def import_events(spark: SparkSession, args: Namespace) -> None:
    """Import rows from another event table, skipping ids that already exist."""
    if args.source.startswith("jdbc:"):
        events_df = _open_database_table(spark, args.source, args.credentials).read()
    else:
        events_df = _read(spark, args.source, "slot_events")
    table = EventTable(spark, args.table)
    table.create()
    table.insert_absent(events_df)


def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert events that a consumer group committed offsets for but never stored."""
    commits_df = _read(spark, args.commits, "group_offsets")
    table = _store(spark, args)
    return recovery.recover_lost_events(
        args.log.read(spark), commits_df, table, args.group
    )


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair and insert quarantined events that have only formatting errors."""
    reserved_ids_df = valid_records(args.log.read(spark)).select("event_id").distinct()
    quarantine = quarantine_table(spark, args.quarantine)
    table = _store(spark, args)
    return recovery.reload_repaired(quarantine, table, args.repairs, reserved_ids_df)


def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish stored events to a log."""
    publishing.republish(EventTable(spark, args.table).read(), args.log)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add log records to an archive partitioned by day."""
    maintenance.archive_log(args.log.read(spark), args.archive)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the event table into a small number of files per event date."""
    return maintenance.compact(EventTable(spark, args.table))


def retire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move old events to an archive, preserving each slot's state."""
    table = EventTable(spark, args.table)
    return maintenance.archive_old_events(
        table, args.archive, timedelta(days=args.days)
    )


def keep_view(spark: SparkSession, args: Namespace) -> None:
    """Maintain a materialized view of the log in the target directory."""
    records_df = args.log.stream(spark, args.checkpoint)
    LIVE_VIEWS[args.view](
        records_df, args.target, **_get_streaming_options(args)
    ).awaitTermination()


def keep_board(spark: SparkSession, args: Namespace) -> None:
    """Maintain a per-lot availability board, initialized from stored events."""
    slots_df = _read(spark, args.slots, "slots")
    lots_df = _read(spark, args.lots, "lots")
    board = live_state.AvailabilityBoard(spark, args.target)
    board.create(EventTable(spark, args.table).read(), slots_df, lots_df)
    board.follow(
        args.log.stream(spark, args.checkpoint), **_get_streaming_options(args)
    ).awaitTermination()


def alert_overstays(spark: SparkSession, args: Namespace) -> None:
    """Write an alert for each stay over 24 hours, using historical and newly inserted events."""
    table = EventTable(spark, args.table)
    stays.start_overstay_alerts(
        table.stream_inserts(),
        args.target,
        history=table.read(),
        **_get_streaming_options(args),
    ).awaitTermination()


def confirm_storage(spark: SparkSession, args: Namespace) -> None:
    """Report whether each valid log record was stored within ten minutes."""
    records_df = args.log.stream(spark, args.checkpoint)
    inserts_df = EventTable(spark, args.table).stream_inserts()
    confirmations = confirmation.StoreConfirmations(spark, args.target)
    confirmations.follow(
        records_df, inserts_df, **_get_streaming_options(args)
    ).awaitTermination()


def keep_summaries(spark: SparkSession, args: Namespace) -> None:
    """Maintain slot states and daily counts from historical and newly inserted events."""
    table = EventTable(spark, args.table)
    summaries.start_summaries(
        table, args.target, **_get_streaming_options(args)
    ).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a directory of input tables without modifying them."""
    return reports()[args.name](spark, args.data)


def _get_streaming_options(args: Namespace) -> dict[str, str | bool]:
    return {"checkpoint": args.checkpoint, "keep_running": args.keep_running}


def _store(spark: SparkSession, args: Namespace) -> EventStore:
    """Open the file-based or JDBC event table, creating it if it does not exist."""
    if args.store.startswith("jdbc:"):
        store = _open_database_table(spark, args.store, args.credentials)
    else:
        store = EventTable(spark, args.store)
    store.create()
    return store


def _open_database_table(
    spark: SparkSession, url: str, credentials_path: Path | None
) -> DatabaseEventTable:
    properties = (
        json.loads(credentials_path.read_text("utf-8")) if credentials_path else {}
    )
    return DatabaseEventTable(spark, Database(url, properties))


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(path)
