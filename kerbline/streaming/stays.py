"""Streaming jobs for completed parking stays and overstay alerts.

Both jobs keep one state row per slot in a table, prepend it to the slot's new events and reuse the
batch logic for detecting runs. A per-key state function would send a noisy sensor's whole batch to
one task; this approach splits its events into chunks like any other hot key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.files import Folder
from kerbline.functions.fields import is_entry
from kerbline.functions.times import HOUR, timestamp_literal, micros_between
from kerbline.operators.ordering import OrderedRows, earlier_max, following
from kerbline.operators.rows import get_time_range
from kerbline.operators.slots import find_run_starts
from kerbline.operators.status import get_slot_status_rows
from kerbline.parallel import run_concurrently
from kerbline.schemas import (
    EVENT_ORDER,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    SLOT_KEY,
    STRING,
    columns,
)
from kerbline.scratch import cached, materialize, scratch_path
from kerbline.sources.replay import in_time_order, replay_log, replayed
from kerbline.sources.tables import read_table
from kerbline.storage.ownership import writing_for
from kerbline.storage.revised import BatchTable, UpsertTable
from kerbline.storage.sinks import for_each_batch

OVERSTAY_THRESHOLD = 24 * HOUR

COMPLETED_STAY_SCHEMA = columns(
    lot_id=STRING,
    slot_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    duration_us=LONG,
    end_type=STRING,
)
OVERSTAY_ALERT_SCHEMA = columns(
    entry_event_id=STRING,
    lot_id=STRING,
    slot_id=STRING,
    started_at=TIMESTAMP,
    due_at=TIMESTAMP,
)

# A slot's latest event time so far, and the start of its open stay, if any.
_STAY_STATE_SCHEMA = columns(
    lot_id=STRING, slot_id=STRING, newest=TIMESTAMP, parked_since=TIMESTAMP
)
# The event that started a slot's current state, and whether that stay has triggered an alert.
_ALERT_STATE_SCHEMA = columns(
    lot_id=STRING,
    slot_id=STRING,
    event_time=TIMESTAMP,
    event_id=STRING,
    occupied=BOOLEAN,
    alerted=BOOLEAN,
)


def start_completed_stays(
    records: DataFrame, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Append each stay as soon as its slot is freed. Open stays never expire.

    A record is applied only if its event time is later than that of every record received before
    it for the same slot, so duplicates and out-of-order records are ignored.
    """
    spark = records.sparkSession
    stays_table = BatchTable(spark, target, COMPLETED_STAY_SCHEMA)
    state_table = UpsertTable(
        spark, f"{checkpoint}/slots", _STAY_STATE_SCHEMA, SLOT_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            previous_state = materialize(
                state_table.lookup(batch.select(*SLOT_KEY).distinct(), before=batch_id)
            )
            stays = materialize(_update_stays(previous_state, batch))
            is_open = F.col("ended_at").isNull()
            open_stays = stays.where(is_open).select(
                *SLOT_KEY, F.col("started_at").alias("parked_since")
            )
            event_times = previous_state.select(*SLOT_KEY, "newest").union(
                batch.select(*SLOT_KEY, "event_timestamp")
            )
            latest_times = event_times.groupBy(*SLOT_KEY).agg(
                F.max("newest").alias("newest")
            )
            run_concurrently(
                spark,
                lambda: stays_table.append(stays.where(~is_open), batch_id),
                lambda: state_table.upsert(
                    latest_times.join(open_stays, SLOT_KEY, "left"), batch_id
                ),
            )

    statuses = get_slot_status_rows(records).drop("event_id", "timestamp")
    return for_each_batch(
        statuses, process_batch, checkpoint, keep_running=keep_running
    )


def _update_stays(previous_state: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of status rows to the previous slot state; return the open and closed stays."""
    event_time = F.col("event_timestamp")
    parked_since = F.col("parked_since")
    new_rows = batch.withColumns(
        {"started_at": event_time, "newest": event_time, "is_new": F.lit(True)}
    )
    state_rows = previous_state.withColumns(
        {
            "started_at": parked_since,
            "occupied": parked_since.isNotNull(),
            "is_new": F.lit(False),
        }
    )
    combined = new_rows.unionByName(state_rows, allowMissingColumns=True)
    in_order_rows = (
        OrderedRows.of(
            combined, SLOT_KEY, ["is_new", "kafka_timestamp", "partition", "offset"]
        )
        .scan(seen=earlier_max("newest"))
        .where(F.col("seen").isNull() | (F.col("newest") > F.col("seen")))
    )
    return (
        find_run_starts(in_order_rows)
        .scan(ended_at=following("started_at"), end_type=following("event_type"))
        .to_frame()
        .where("occupied")
        .withColumn("duration_us", micros_between("started_at", "ended_at"))
        .select(*COMPLETED_STAY_SCHEMA.names)
    )


def start_overstay_alerts(
    events: DataFrame,
    target: str,
    checkpoint: str,
    *,
    history: DataFrame | None = None,
    keep_running: bool = False,
) -> StreamingQuery:
    """Append one alert for each stay longer than 24 hours, from a stream of stored events.

    The current time is the batch's maximum event time across all slots, so idle slots also trigger
    alerts. Events ordered at or before the start of their slot's current state are ignored. The
    first run backfills from ``history``; the stream may safely overlap with it.
    """
    spark = events.sparkSession
    alerts_table = BatchTable(spark, target, OVERSTAY_ALERT_SCHEMA)
    state_table = UpsertTable(
        spark, f"{checkpoint}/slots", _ALERT_STATE_SCHEMA, SLOT_KEY
    )

    def apply_events(stored_events: DataFrame, revision: int) -> None:
        batch = stored_events.select(
            *SLOT_KEY, *EVENT_ORDER, is_entry().alias("occupied")
        )
        max_event_time = get_time_range(batch).last
        is_overdue = _is_unalerted_stay() & (
            F.col("event_time") < timestamp_literal(max_event_time - OVERSTAY_THRESHOLD)
        )
        slot_keys = batch.select(*SLOT_KEY).union(
            state_table.keys_that_may_meet(is_overdue, before=revision)
        )
        previous_state = materialize(
            state_table.lookup(slot_keys.distinct(), before=revision)
        )
        updates = materialize(
            _compute_overstay_updates(previous_state, batch, max_event_time)
        )
        renames = {"event_id": "entry_event_id", "event_time": "started_at"}
        run_concurrently(
            spark,
            lambda: alerts_table.append(
                updates.where("alerted").withColumnsRenamed(renames), revision
            ),
            lambda: state_table.upsert(
                updates.where(F.col("ended_at").isNull()), revision
            ),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        apply_events(batch, batch_id + 1)

    if history is not None and not (
        alerts_table.revisions() and state_table.next_revision()
    ):
        with writing_for(Folder(spark, checkpoint)):
            apply_events(history, 0)
    return for_each_batch(events, process_batch, checkpoint, keep_running=keep_running)


def _compute_overstay_updates(
    previous_state: DataFrame, batch: DataFrame, max_event_time: int
) -> DataFrame:
    """Return the first event of each run that is newly ``alerted`` or is a slot's new state."""
    new_rows = batch.withColumns({"alerted": F.lit(False), "is_new": F.lit(True)})
    combined = new_rows.unionByName(previous_state.withColumn("is_new", F.lit(False)))
    in_order_rows = (
        OrderedRows.of(combined, SLOT_KEY, ["is_new", *EVENT_ORDER])
        .scan(seen=earlier_max(F.struct(*EVENT_ORDER)))
        .where(F.col("seen").isNull() | (F.struct(*EVENT_ORDER) > F.col("seen")))
    )
    due_at = F.timestamp_micros(F.unix_micros("event_time") + OVERSTAY_THRESHOLD)
    is_overdue = _is_unalerted_stay() & (
        F.coalesce("ended_at", timestamp_literal(max_event_time)) > due_at
    )
    return (
        find_run_starts(in_order_rows)
        .scan(ended_at=following("event_time"))
        .to_frame()
        .withColumns({"due_at": due_at, "alerted": is_overdue})
        .where("alerted OR (is_new AND ended_at IS NULL)")
    )


def _is_unalerted_stay() -> Column:
    return F.col("occupied") & ~F.col("alerted")


def stream_completed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each parking stay from the log as soon as its slot is freed."""
    target = replay_log(spark, data_dir, start_completed_stays, in_time_order)
    return BatchTable(spark, target, COMPLETED_STAY_SCHEMA).read()


def stream_overstay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events in time order and emit one alert per stay longer than 24 hours."""
    target = scratch_path(spark, "alerts")
    checkpoint = scratch_path(spark, "checkpoint")
    events = read_table(spark, data_dir, "slot_events")
    with replayed(events, in_time_order(events, "event_time")) as replay:
        replay.play(lambda: start_overstay_alerts(replay.stream(), target, checkpoint))
    return BatchTable(spark, target, OVERSTAY_ALERT_SCHEMA).read()
