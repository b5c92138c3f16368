"""Live status job that parses every log record into an event with an occupied flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.times import utc_date
from kerbline.operators.status import get_slot_status_rows, status_rows
from kerbline.schemas import (
    DATE,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    STATUS_ROW_SCHEMA,
    STRING,
    columns,
)
from kerbline.scratch import cached, scratch_path
from kerbline.sources.logs import FolderLog, Log, Start
from kerbline.sources.replay import replay_log
from kerbline.sources.tables import table_path
from kerbline.storage.revised import BatchTable
from kerbline.storage.sinks import BatchHandler, append_to_folder, for_each_batch

PREVIEW_ROWS = 20

DISTINCT_EVENT_SCHEMA = columns(
    event_id=STRING,
    event_type=STRING,
    slot_id=STRING,
    lot_id=STRING,
    event_timestamp=TIMESTAMP,
    occupied=BOOLEAN,
)


def print_batch(batch: DataFrame, batch_id: int) -> None:
    """Print a batch's id and up to 20 of its rows, untruncated."""
    print(f"Batch {batch_id}")
    batch.show(PREVIEW_ROWS, truncate=False)


def start_status_job(
    spark: SparkSession,
    log: Log,
    checkpoint: str,
    handler: BatchHandler = print_batch,
    *,
    start: Start = "latest",
    strict_time: bool = False,
    keep_running: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch's status rows to ``handler``, including duplicates.

    By default, only records that arrive after the first start are processed. With ``strict_time``,
    an unparseable event time fails the job instead of producing a null.
    """
    statuses = status_rows(log.stream(spark, checkpoint, start), strict_time)
    return for_each_batch(statuses, handler, checkpoint, keep_running=keep_running)


def start_status_archive(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Append each record's status row exactly once to a folder partitioned by ``log_date``."""
    statuses = status_rows(records).withColumn("log_date", utc_date("kafka_timestamp"))
    return append_to_folder(
        statuses, target, checkpoint, split_by=["log_date"], keep_running=keep_running
    )


def start_distinct_events(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Append the first occurrence of each event, dropping duplicates however late they arrive."""
    events = deduplicate_stream(
        get_slot_status_rows(records), DISTINCT_EVENT_SCHEMA.names
    )
    return append_to_folder(
        events, target, checkpoint, stateful=True, keep_running=keep_running
    )


def deduplicate_stream(stream: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select the given columns and deduplicate. There is no watermark, so state never expires.

    Spark's streaming deduplication sends all duplicates of a row to one task, with no map-side
    combine. Each task therefore deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_arrow_batches(batches):
        import pyarrow

        for batch in batches:
            groups = pyarrow.table(batch).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    projected = stream.select(*column_names)
    return projected.mapInArrow(
        deduplicate_arrow_batches, projected.schema
    ).dropDuplicates()


def status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job over the whole log and return every row that its handler received."""
    status_table = BatchTable(spark, scratch_path(spark, "status"), STATUS_ROW_SCHEMA)
    _drain_log(spark, data_dir, status_table.append)
    return status_table.read()


def status_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the 20 latest status rows of each batch; return them with the batch's id and size."""
    schema = columns(columns(batch_id=LONG, batch_rows=LONG), STATUS_ROW_SCHEMA)
    preview_table = BatchTable(spark, scratch_path(spark, "preview"), schema)

    def preview_batch(batch: DataFrame, batch_id: int) -> None:
        latest_first = batch.orderBy(
            "kafka_timestamp", "partition", "offset", ascending=False
        )
        batch_metadata = {
            "batch_id": F.lit(batch_id),
            "batch_rows": F.lit(batch.count()),
        }
        with cached(latest_first.limit(PREVIEW_ROWS)) as preview:
            print_batch(preview, batch_id)
            preview_table.append(preview.withColumns(batch_metadata), batch_id)

    _drain_log(spark, data_dir, preview_batch)
    return preview_table.read()


def status_stream_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the status stream to a folder across restarts; summarize it per day and partition."""
    target = replay_log(spark, data_dir, start_status_archive)
    return (
        spark.read.schema(columns(STATUS_ROW_SCHEMA, log_date=DATE))
        .parquet(target)
        .groupBy("log_date", F.col("partition").alias("log_partition"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.count_if("occupied").alias("occupied_records"),
            F.count_if(F.col("event_timestamp").isNull()).alias("timeless_records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status stream without duplicates, however far apart they arrive."""
    target = replay_log(spark, data_dir, start_distinct_events)
    return spark.read.schema(DISTINCT_EVENT_SCHEMA).parquet(target)


def _drain_log(spark: SparkSession, data_dir: str, handler: BatchHandler) -> None:
    log = FolderLog(table_path(spark, data_dir, "event_log"))
    checkpoint = scratch_path(spark, "checkpoint")
    start_status_job(
        spark, log, checkpoint, handler, start="earliest"
    ).awaitTermination()
