"""Helpers for starting checkpointed streaming queries.

By default a query processes all available data and stops, which suits scheduled runs. With
``keep_running`` it runs until it is stopped. In both modes it resumes from its checkpoint.
"""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.files import Folder
from kerbline.scratch import short_lived_steps
from kerbline.session import get_parallelism, session_defaults
from kerbline.storage.ownership import claim_ownership, writing_for
from kerbline.storage.revised import UpsertTable

BatchHandler = Callable[[DataFrame, int], None]

# Keep state on disk rather than on the heap, and disable row tracking to avoid a read per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config at startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    *,
    keep_running: bool = False,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its id. A failed batch is retried on restart."""
    writer = _build_foreach_batch_writer(stream_df, handler, checkpoint)
    return _start_query(stream_df, writer, checkpoint, keep_running, stateful=False)


def append_to_folder(
    stream_df: DataFrame,
    target: str,
    checkpoint: str,
    *,
    split_by: Sequence[str] = (),
    stateful: bool = False,
    keep_running: bool = False,
) -> StreamingQuery:
    """Append a stream to a Parquet directory, with exactly-once semantics for Spark readers."""
    with writing_for(Folder(stream_df.sparkSession, checkpoint)):
        claim_ownership(Folder(stream_df.sparkSession, target))
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", target)
        .partitionBy(*split_by)
    )
    return _start_query(stream_df, writer, checkpoint, keep_running, stateful)


def upsert_into(
    aggregates_df: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    *,
    keep_running: bool = False,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""
    writer = _build_foreach_batch_writer(
        aggregates_df, table.upsert, checkpoint
    ).outputMode("update")
    return _start_query(aggregates_df, writer, checkpoint, keep_running, stateful=True)


def has_committed_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether any batch has been committed under this checkpoint."""
    return (Folder(spark, checkpoint) / "commits").has_files()


def _build_foreach_batch_writer(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps(), writing_for(
            Folder(stream_df.sparkSession, checkpoint)
        ):
            handler(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def _start_query(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    checkpoint: str,
    keep_running: bool,
    stateful: bool,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    if not keep_running:
        writer = writer.trigger(availableNow=True)
    # A checkpoint permanently fixes the number of state partitions, so size it to the cluster.
    # For stateless queries, Spark adapts the partition count to the size of each batch.
    stateful_configs = _STATE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark))
    }
    with _query_start_lock, session_defaults(
        spark, stateful_configs if stateful else {}
    ):
        return writer.option("checkpointLocation", checkpoint).start()
