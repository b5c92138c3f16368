"""Relay the unkeyed raw log to a validated log keyed by slot.

In the raw log, a slot's events can land in any partition. In the relayed log they share a partition
and keep their arrival order, so each parallel consumer sees all the events for its slots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.files import Folder
from kerbline.functions.times import format_iso_timestamp
from kerbline.operators.encoding import to_json_payload
from kerbline.operators.ordering import OrderedRows, position
from kerbline.operators.validation import accepted, validate_records, rejected, verdicts
from kerbline.parallel import run_concurrently
from kerbline.schemas import EVENT_VALUES_SCHEMA, KEYED_RECORD_SCHEMA, SLOT_KEY
from kerbline.scratch import cached, scratch_path
from kerbline.sources.logs import FolderLog, Log
from kerbline.sources.replay import in_time_order, replayed
from kerbline.sources.tables import read_table
from kerbline.storage.keyed import DailyTable, quarantine_table
from kerbline.storage.sinks import for_each_batch

DEFAULT_PARTITIONS = 8


def start_relay(
    spark: SparkSession,
    source: Log,
    target: Log,
    quarantine: DailyTable,
    checkpoint: str,
    *,
    partitions: int = DEFAULT_PARTITIONS,
    keep_running: bool = False,
) -> StreamingQuery:
    """Publish valid records with normalized values, including duplicates; quarantine the rest.

    ``partitions`` is fixed per checkpoint, as changing it would move slots between partitions.
    """
    metadata_dir = Folder(spark, checkpoint) / "relay"
    if metadata_dir.numbered("partitions") not in ([], [partitions]):
        raise ValueError(
            f"The relay under {checkpoint} began with another number of partitions."
        )
    (metadata_dir / f"partitions={partitions}").make()

    def relay_batch(records: DataFrame, batch_id: int) -> None:
        with cached(verdicts(records)) as validated:
            # The count also populates the cache, so the two writes don't each parse the records.
            if validated.count():
                run_concurrently(
                    records.sparkSession,
                    lambda: target.publish_keyed(
                        to_keyed_records(accepted(validated), partitions), batch_id
                    ),
                    lambda: quarantine.insert_absent(rejected(validated)),
                )

    records = source.stream(spark, checkpoint)
    return for_each_batch(records, relay_batch, checkpoint, keep_running=keep_running)


def to_keyed_records(valid_df: DataFrame, partitions: int) -> DataFrame:
    """Key valid records by slot, encoded as a JSON array. Output offsets are not assigned."""
    key = F.to_json(F.array(*SLOT_KEY))
    return valid_df.withColumn("timestamp", format_iso_timestamp("event_time")).select(
        F.col("log_partition").alias("origin_partition"),
        F.col("log_offset").alias("origin_offset"),
        "log_time",
        to_json_payload().alias("payload"),
        key.alias("record_key"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).alias("log_partition"),
    )


def stream_keyed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the log to one keyed by slot, then read back and return the relayed records.

    ``log_partition`` and ``log_offset`` give a record's position in the source log. ``slot_rank``
    is its rank among its slot's records in the new log.
    """
    log = read_table(spark, data_dir, "event_log")
    target = FolderLog(scratch_path(spark, "log"))
    quarantine = quarantine_table(spark, scratch_path(spark, "quarantine"))
    checkpoint = scratch_path(spark, "checkpoint")
    Folder(spark, target.path).make()
    with replayed(log, in_time_order(log)) as replay:
        source = FolderLog(replay.path)
        replay.play(lambda: start_relay(spark, source, target, quarantine, checkpoint))

    relayed = spark.read.schema(KEYED_RECORD_SCHEMA).parquet(
        target.path, recursiveFileLookup=True
    )
    ranked = OrderedRows.of(relayed, ["record_key"], ["log_offset"]).scan(
        slot_rank=position()
    )
    return validate_records(ranked.to_frame()).select(
        F.col("origin_partition").alias("log_partition"),
        F.col("origin_offset").alias("log_offset"),
        *EVENT_VALUES_SCHEMA.names,
        "record_key",
        F.col("log_partition").cast("int").alias("out_partition"),
        F.col("log_offset").alias("out_offset"),
        "slot_rank",
    )
