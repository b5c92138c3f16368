"""Join the live log with the stream of table inserts to confirm that records are stored on time.

Spark's stream-stream join would send all duplicates of an id to one task, and would stop emitting
when the inserts stop, which is exactly when the ingest is down. The streams are therefore joined
per micro-batch, with hot ids spread across tasks, and only the log advances time.

Either stream may be arbitrarily far ahead of the other, so state never expires. Inserts and misses
are partitioned by day, and each batch reads only the partitions that could contain a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.times import MINUTE, timestamp_literal, micros_between
from kerbline.operators.joins import join_lookup, semi_join
from kerbline.operators.rows import last_per_key, get_time_range
from kerbline.operators.validation import valid_records
from kerbline.parallel import run_concurrently
from kerbline.schemas import (
    BOOLEAN,
    TIMESTAMP,
    LOG_ORDER,
    LOG_POSITION_SCHEMA,
    LONG,
    STRING,
    columns,
)
from kerbline.scratch import cached, materialize, scratch_path
from kerbline.sources.replay import in_time_order, replayed
from kerbline.sources.tables import read_table
from kerbline.storage.keyed import DailyTable, record_table
from kerbline.storage.revised import BatchTable
from kerbline.storage.sinks import for_each_batch

CONFIRMATION_TIMEOUT = 10 * MINUTE
# How far past a deadline the log must be before a miss is reported. This avoids false alarms from
# in-flight inserts and does not affect the final result.
GRACE_PERIOD = 5 * MINUTE

CONFIRMATION_SCHEMA = columns(
    LOG_POSITION_SCHEMA, event_id=STRING, confirmed=BOOLEAN, delay_us=LONG
)
_RECORD_SCHEMA = columns(LOG_POSITION_SCHEMA, event_id=STRING, log_time=TIMESTAMP)
_INSERT_SCHEMA = columns(event_id=STRING, created_at=TIMESTAMP)


class StoreConfirmations:
    """Tracks whether each valid record's id was stored within ten minutes of its log time.

    Confirmations are written to ``verdicts`` immediately, and misses once the log has passed the
    record's deadline. If an on-time insert is read later, a confirmation supersedes the miss.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.verdicts = BatchTable(spark, f"{path}/verdicts", CONFIRMATION_SCHEMA)
        # Each revision is a full snapshot of the records still pending after its batch.
        self._waiting = BatchTable(spark, f"{path}/waiting", _RECORD_SCHEMA)
        self._missed = record_table(spark, f"{path}/missed", _RECORD_SCHEMA)
        self._inserts = DailyTable(
            spark,
            f"{path}/stored",
            _INSERT_SCHEMA,
            ["event_id"],
            "created_at",
            "created_on",
        )

    def follow(
        self,
        records: DataFrame,
        inserts: DataFrame,
        checkpoint: str,
        *,
        keep_running: bool = False,
    ) -> StreamingQuery:
        """Start a query that checks log records against the event table's insert stream."""
        valid = valid_records(records).select(*_RECORD_SCHEMA.names)
        combined = valid.unionByName(
            inserts.select(*_INSERT_SCHEMA.names).dropna(), allowMissingColumns=True
        )
        return for_each_batch(
            combined, self._advance, checkpoint, keep_running=keep_running
        )

    def read(self, final: bool = False) -> DataFrame:
        """Return each record's current result. With ``final``, pending records count as misses."""
        results = self.verdicts.read()
        if final:
            pending = self._waiting.read_latest()
            misses = pending.select(
                *LOG_ORDER, "event_id", F.lit(False).alias("confirmed")
            )
            results = results.unionByName(misses, allowMissingColumns=True)
        return last_per_key(results, LOG_ORDER, ["confirmed"])

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            max_log_time = get_time_range(batch, "log_time").last
            inserts = batch.select(*_INSERT_SCHEMA.names).dropna()
            self._inserts.insert_absent(inserts)
            missed = self._missed.on_days_of(
                inserts, *_time_bounds("created_at", -CONFIRMATION_TIMEOUT)
            )
            misses_to_recheck = semi_join(
                missed.select(*_RECORD_SCHEMA.names), inserts.select("event_id")
            )
            records = materialize(
                batch.select(*_RECORD_SCHEMA.names)
                .dropna()
                .unionByName(self._waiting.read_latest(before=batch_id))
                .withColumn("reported", F.lit(False))
                .unionByName(misses_to_recheck.withColumn("reported", F.lit(True)))
            )
        candidates = self._inserts.on_days_of(
            records, *_time_bounds("log_time", CONFIRMATION_TIMEOUT)
        )
        matched_inserts = semi_join(
            candidates.select(*_INSERT_SCHEMA.names),
            records.select("event_id").distinct(),
        )

        delay = micros_between("log_time", "created_at")
        results = (
            join_lookup(records, materialize(matched_inserts), ["event_id"])
            .withColumn(
                "delay_us", F.when(delay.between(0, CONFIRMATION_TIMEOUT), delay)
            )
            .withColumn("confirmed", F.col("delay_us").isNotNull())
        )
        is_pending = ~F.col("confirmed") & ~F.col("reported")
        is_overdue = F.col("log_time") < timestamp_literal(
            max_log_time - CONFIRMATION_TIMEOUT - GRACE_PERIOD
        )
        should_emit = F.col("confirmed") | is_pending & is_overdue
        run_concurrently(
            batch.sparkSession,
            lambda: self.verdicts.append(results.where(should_emit), batch_id),
            lambda: self._missed.insert_absent(results.where(is_pending & is_overdue)),
            lambda: self._waiting.append(
                results.where(is_pending & ~is_overdue), batch_id
            ),
        )


def stream_store_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid log record's event was stored within ten minutes.

    The log and the inserts are replayed as separate streams, each ordered by its own timestamps.
    """
    log = read_table(spark, data_dir, "event_log")
    stored_events = (
        read_table(spark, data_dir, "slot_events")
        .select(*_INSERT_SCHEMA.names)
        .dropna()
    )
    confirmations = StoreConfirmations(spark, scratch_path(spark, "confirmations"))
    checkpoint = scratch_path(spark, "checkpoint")
    with (
        replayed(log, in_time_order(log)) as log_replay,
        replayed(
            stored_events, in_time_order(stored_events, "created_at")
        ) as insert_replay,
    ):
        while any(run_concurrently(spark, log_replay.deliver, insert_replay.deliver)):
            confirmations.follow(
                log_replay.stream(), insert_replay.stream(), checkpoint
            ).awaitTermination()
    return confirmations.read(final=True)


def _time_bounds(time_col: str, offset_us: int) -> tuple[Column, Column]:
    return F.col(time_col), F.timestamp_micros(F.unix_micros(time_col) + offset_us)
