"""End-to-end checks of a deployment's guarantees, run on real data in scratch directories."""

from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.payloads import parse_json_lenient
from kerbline.functions.times import job_clock
from kerbline.operators.commits import current_positions
from kerbline.operators.joins import join_lookup, semi_join
from kerbline.operators.validation import valid_records
from kerbline.plans.loading import copy_to_scratch_table
from kerbline.plans.publishing import publish_signals
from kerbline.schemas import LOG_ORDER, STATUS_ROW_SCHEMA, MAX_FIELD_LENGTHS
from kerbline.scratch import materialize, scratch_path
from kerbline.sources.logs import FolderLog, at_or_after
from kerbline.sources.replay import in_log_order, replayed
from kerbline.sources.tables import read_signals, read_table
from kerbline.storage.event_table import EventTable
from kerbline.storage.keyed import DailyTable, quarantine_table
from kerbline.storage.revised import BatchTable
from kerbline.streaming.ingest import (
    BatchObserver,
    LoadedBatch,
    ReaderGroup,
    start_ingest,
)
from kerbline.streaming.status import start_status_job

STOP_AT = datetime(2025, 4, 1, tzinfo=UTC)


class PlannedCrash(RuntimeError):
    """Simulates an ingest crash after a batch is written but before it is checkpointed."""


def ingest_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the ingest, then replay the full log; return table metrics per stage.

    ``changed_rows`` counts rows deleted or modified since the previous stage, and should be 0.
    """
    table = EventTable(spark, copy_to_scratch_table(spark, data_dir))
    quarantine = quarantine_table(spark, scratch_path(spark, "quarantine"))
    checkpoint, fresh_checkpoint = (scratch_path(spark, "checkpoint") for _ in range(2))
    collector = _StageMetricsCollector(table, quarantine)
    baseline_metrics = collector.measure("before")

    records = read_table(spark, data_dir, "event_log")
    with replayed(records, in_log_order(records)) as replay:

        def start_query(
            checkpoint_path: str, *observers: BatchObserver
        ) -> StreamingQuery:
            log = FolderLog(replay.path)
            return start_ingest(
                spark, log, table, quarantine, checkpoint_path, after_batch=observers
            )

        replay.deliver()
        _await_crash(start_query(checkpoint, _crash))
        replay.play(lambda: start_query(checkpoint))
        restart_metrics = collector.measure("restarted")
        start_query(fresh_checkpoint).awaitTermination()
    return baseline_metrics.union(restart_metrics).union(
        collector.measure("replayed", last=True)
    )


def ingest_group_commits(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop and resume the ingest as a reader group; check each run's commits against the table.

    The first run reads each partition up to, but excluding, its first record at or after
    ``stop_at``. Per ``stage`` and partition, ``lost_ids`` counts ids that were consumed but not
    stored, and should be 0.
    """
    records = read_table(spark, data_dir, "event_log")
    table = EventTable(spark, copy_to_scratch_table(spark, data_dir))
    quarantine = quarantine_table(spark, scratch_path(spark, "quarantine"))
    group = ReaderGroup(spark, scratch_path(spark, "commits"))
    checkpoint = scratch_path(spark, "checkpoint")
    records_after_stop = records.where(F.col("log_time") >= job_clock(stop_at))
    # Collects only one row per topic partition.
    stop_offsets = dict(
        records_after_stop.groupBy("log_partition").min("log_offset").collect()
    )
    is_after_stop = at_or_after(stop_offsets) & F.col("log_partition").isin(
        list(stop_offsets)
    )

    stage_metrics = []
    with replayed(records, [~is_after_stop, is_after_stop]) as replay:
        log = FolderLog(replay.path)
        for stage in ("stopped", "finished"):
            replay.deliver()
            start_ingest(
                spark, log, table, quarantine, checkpoint, group=group
            ).awaitTermination()
            progress = _summarize_group_progress(group, records, log.read(spark), table)
            stage_metrics.append(
                materialize(progress.select(F.lit(stage).alias("stage"), "*"))
            )
    return DataFrame.union(*stage_metrics)


def publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending signals and trace each through both the status job and the ingest.

    Every signal should produce one status row. Its ``outcome`` is either ``stored``, alongside the
    stored string fields, or the ingest's rejection reason.
    """
    log = FolderLog(scratch_path(spark, "log"))
    published = publish_signals(
        read_signals(spark, data_dir), log, scratch_path(spark, "outbox")
    )

    status_table = BatchTable(spark, scratch_path(spark, "status"), STATUS_ROW_SCHEMA)
    table = EventTable(spark, scratch_path(spark, "events"))
    quarantine = quarantine_table(spark, scratch_path(spark, "quarantine"))
    status_checkpoint, ingest_checkpoint = (
        scratch_path(spark, "checkpoint") for _ in range(2)
    )
    queries = [
        start_status_job(
            spark, log, status_checkpoint, status_table.append, start="earliest"
        ),
        start_ingest(spark, log, table, quarantine, ingest_checkpoint),
    ]
    for query in queries:
        query.awaitTermination()

    statuses = (
        status_table.read()
        .groupBy("event_id")
        .agg(F.count("*").alias("status_rows"), F.bool_or("occupied").alias("occupied"))
    )
    stored = table.read().select(
        "event_id", F.lit("stored").alias("outcome"), *MAX_FIELD_LENGTHS
    )
    rejected = quarantine.read().select(
        parse_json_lenient(F.col("payload"), ["event_id"])["event_id"].alias(
            "event_id"
        ),
        F.col("reason").alias("outcome"),
    )
    return (
        published.select("signal_id", "event_id")
        .join(statuses, "event_id", "left")
        .join(
            stored.unionByName(rejected, allowMissingColumns=True), "event_id", "left"
        )
        .fillna({"status_rows": 0})
        .drop("event_id")
    )


def _summarize_group_progress(
    group: ReaderGroup, records: DataFrame, seen: DataFrame, table: EventTable
) -> DataFrame:
    """Return the group's committed offset, lag, and stored and lost id counts per partition."""
    is_unread = F.coalesce(F.col("log_offset") >= F.col("next_offset"), F.lit(True))
    backlog = (
        join_lookup(
            records.select(*LOG_ORDER),
            current_positions(group.commits()),
            ["log_partition"],
        )
        .groupBy("log_partition", "next_offset")
        .agg(F.count_if(is_unread).alias("unread_records"))
    )
    stored = table.read().select("event_id", F.lit(True).alias("stored"))
    id_counts = (
        valid_records(seen)
        .select("log_partition", "event_id")
        .distinct()
        .join(stored, "event_id", "left")
        .groupBy("log_partition")
        .agg(
            F.count("stored").alias("stored_ids"),
            F.count_if(F.isnull("stored")).alias("lost_ids"),
        )
    )
    return backlog.join(id_counts, "log_partition", "left").fillna(
        {"stored_ids": 0, "lost_ids": 0}
    )


def _crash(batch: LoadedBatch) -> None:
    raise PlannedCrash(f"Batch {batch.batch_id} is written; its progress is not saved.")


def _await_crash(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise


class _StageMetricsCollector:
    """Collects output table metrics per stage, comparing row checksums with the previous stage."""

    def __init__(self, table: EventTable, quarantine: DailyTable) -> None:
        self.table = table
        self.quarantine = quarantine
        self.checksums: DataFrame | None = None

    def measure(self, stage: str, last: bool = False) -> DataFrame:
        events = self.table.read()
        previous_checksums = self.checksums
        checksums = events.select(
            F.xxhash64(F.input_file_name()).alias("file"),
            F.xxhash64(*events.columns).alias("checksum"),
        )
        self.checksums = checksums if last else materialize(checksums)
        changed_count = F.lit(0).cast("long")
        if previous_checksums is not None and _any_file_changed(
            previous_checksums, self.checksums
        ):
            changed_count = _row_count(
                previous_checksums.join(self.checksums, "checksum", "left_anti")
            )
        metrics = events.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("table_rows"),
            F.count("event_id").alias("ids"),
        )
        extra_metrics = {
            "distinct_ids": F.col("ids") - _count_duplicates(events),
            "quarantined_rows": _row_count(self.quarantine.read()),
            "changed_rows": changed_count,
        }
        return materialize(metrics.withColumns(extra_metrics).drop("ids"))


def _any_file_changed(previous: DataFrame, current: DataFrame) -> bool:
    """Check for a missing file or a changed per-file checksum total. False means no row changed."""
    totals = [F.count("*"), F.sum(F.col("checksum").cast("decimal(20,0)"))]
    before, after = (
        checksums.groupBy("file").agg(*totals) for checksums in (previous, current)
    )
    return not before.subtract(after).isEmpty()


def _count_duplicates(events: DataFrame) -> Column:
    """Return the exact duplicate id count. Only ids that share a hash are shuffled as strings."""
    ids = events.select("event_id", F.xxhash64("event_id").alias("id_hash")).dropna()
    duplicate_hashes = materialize(
        ids.groupBy("id_hash").count().where(F.col("count") > 1).drop("count")
    )
    return (
        semi_join(ids, duplicate_hashes)
        .agg(F.count("*") - F.count_distinct("event_id"))
        .scalar()
    )


def _row_count(rows: DataFrame) -> Column:
    return rows.agg(F.count("*")).scalar()
