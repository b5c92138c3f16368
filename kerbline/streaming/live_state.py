"""Live state of slots and lots. Late and duplicate records never overwrite a newer state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.rows import last_per_key
from kerbline.operators.slots import get_latest_events
from kerbline.operators.status import get_slot_status_rows
from kerbline.parallel import run_concurrently
from kerbline.schemas import BOOLEAN, TIMESTAMP, LONG, SLOT_KEY, STRING, columns
from kerbline.scratch import cached, materialize
from kerbline.sources.replay import replay_log
from kerbline.sources.tables import read_table
from kerbline.storage.revised import UpsertTable
from kerbline.storage.sinks import for_each_batch, upsert_into

# Sort order that determines a slot's latest status row.
RECENCY_ORDER = ["event_timestamp", "partition", "offset"]

LIVE_SLOT_SCHEMA = columns(
    lot_id=STRING,
    slot_id=STRING,
    event_id=STRING,
    event_type=STRING,
    event_timestamp=TIMESTAMP,
    occupied=BOOLEAN,
    records=LONG,
)
LISTED_SLOT_SCHEMA = columns(
    lot_id=STRING,
    slot_id=STRING,
    event_timestamp=TIMESTAMP,
    partition=LONG,
    offset=LONG,
    occupied=BOOLEAN,
)
AVAILABILITY_SCHEMA = columns(
    lot_id=STRING,
    district=STRING,
    capacity=LONG,
    occupied_slots=LONG,
    free_slots=LONG,
    unknown_slots=LONG,
)


def slot_state_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by :func:`start_slot_states`."""
    return UpsertTable(spark, path, LIVE_SLOT_SCHEMA, SLOT_KEY)


def start_slot_states(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Upsert each slot's latest status and record count. Slot state never expires."""
    status = F.struct("event_id", "event_type", "event_timestamp", "occupied")
    states = (
        get_slot_status_rows(records)
        .groupBy(*SLOT_KEY)
        .agg(
            F.max_by(status, F.struct(*RECENCY_ORDER)).alias("newest"),
            F.count("*").alias("records"),
        )
        .select(*SLOT_KEY, "newest.*", "records")
    )
    table = slot_state_table(records.sparkSession, target)
    return upsert_into(states, table, checkpoint, keep_running=keep_running)


class AvailabilityBoard:
    """Maintains occupied, free and unknown counts per lot, for registered slots only.

    Each batch applies the deltas from its changed slots to the lot totals, so the cost scales with
    the batch size rather than the lot size.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.slots = UpsertTable(spark, f"{path}/slots", LISTED_SLOT_SCHEMA, SLOT_KEY)
        self.lots = UpsertTable(spark, f"{path}/lots", AVAILABILITY_SCHEMA, ["lot_id"])

    def create(self, history: DataFrame, slots: DataFrame, lots: DataFrame) -> None:
        """Initialize the board, if absent, from each registered slot's latest stored event."""
        if self.lots.next_revision():
            return
        # Stored events have no log position. Nulls sort first, so log records win timestamp ties.
        latest_events = get_latest_events(history).withColumnRenamed(
            "event_time", "event_timestamp"
        )
        initial_state = (
            slots.select(*SLOT_KEY).distinct().join(latest_events, SLOT_KEY, "left")
        )
        self.slots.upsert(
            initial_state.withColumns(
                {"partition": F.lit(None), "offset": F.lit(None)}
            ),
            0,
        )
        counts = (
            self.slots.read()
            .groupBy("lot_id")
            .agg(
                F.count("*").alias("capacity"),
                *[
                    F.sum(expr).alias(name)
                    for name, expr in _slot_count_contributions(
                        F.col("occupied")
                    ).items()
                ],
            )
        )
        self.lots.upsert(counts.join(lots, "lot_id", "left"), 0)

    def follow(
        self, records: DataFrame, checkpoint: str, *, keep_running: bool = False
    ) -> StreamingQuery:
        """Start a query that updates the board on each micro-batch of the log."""
        statuses = get_slot_status_rows(records).select(*LISTED_SLOT_SCHEMA.names)
        return for_each_batch(
            statuses, self._apply, checkpoint, keep_running=keep_running
        )

    def read(self) -> DataFrame:
        """Return one availability row per lot with registered slots."""
        return self.lots.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        revision = batch_id + 1
        with cached(last_per_key(batch, SLOT_KEY, RECENCY_ORDER)) as latest:
            previous_state = self.slots.lookup(latest, before=revision).select(
                *SLOT_KEY,
                F.struct(*RECENCY_ORDER).alias("known"),
                F.col("occupied").alias("was_occupied"),
            )
            is_newer = F.struct(*RECENCY_ORDER) > F.col("known")
            updates = materialize(
                latest.join(previous_state, SLOT_KEY).where(is_newer).drop("known")
            )
        after = _slot_count_contributions(F.col("occupied"))
        before = _slot_count_contributions(F.col("was_occupied"))
        deltas = [F.sum(after[name] - before[name]).alias(name) for name in after]
        run_concurrently(
            batch.sparkSession,
            lambda: self.slots.upsert(updates, revision),
            lambda: self.lots.add(updates.groupBy("lot_id").agg(*deltas), revision),
        )


def stream_slot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each slot's live occupied flag from the log."""
    target = replay_log(spark, data_dir, start_slot_states)
    return slot_state_table(spark, target).read()


def stream_lot_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain availability per lot, initialized from stored history and updated from the log."""
    tables = [
        read_table(spark, data_dir, name) for name in ("slot_events", "slots", "lots")
    ]

    def start_query(records: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
        board = AvailabilityBoard(spark, target)
        board.create(*tables)
        return board.follow(records, checkpoint)

    target = replay_log(spark, data_dir, start_query)
    return AvailabilityBoard(spark, target).read()


def _slot_count_contributions(occupied: Column) -> dict[str, Column]:
    """Return a slot's contribution (0 or 1) to each lot count, given its occupied flag."""
    flags = {"occupied_slots": True, "free_slots": False, "unknown_slots": None}
    return {
        name: occupied.eqNullSafe(F.lit(flag)).cast("long")
        for name, flag in flags.items()
    }
