"""Incrementally update the derived tables as rows are inserted into the event table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.parallel import run_concurrently
from kerbline.plans.summaries import DailyCounts, SlotStates
from kerbline.storage.event_table import EventTable
from kerbline.storage.sinks import for_each_batch


def start_summaries(
    table: EventTable, target: str, checkpoint: str, *, keep_running: bool = False
) -> StreamingQuery:
    """Keep ``slot_states`` and ``daily_counts`` under ``target`` in sync with an event table.

    Both are initialized from the rows not covered by the insert stream, then merge in each
    micro-batch. The merges are idempotent, so a redelivered batch is counted only once.
    """
    spark = table.spark
    history = table.read_unstreamed()
    states = SlotStates(spark, f"{target}/slot_states")
    counts = DailyCounts(spark, f"{target}/daily_counts")
    run_concurrently(
        spark, lambda: states.create(history), lambda: counts.create(history)
    )

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            spark, lambda: states.merge(batch), lambda: counts.merge(batch)
        )

    return for_each_batch(
        table.stream_inserts(), merge_batch, checkpoint, keep_running=keep_running
    )
