"""Derive slot states and parking stays from slot events.

A slot's events are ordered by ``event_time``, then ``event_id``. Ingestion time is ignored, so a
late-arriving row never overrides a newer event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.fields import is_entry
from kerbline.functions.times import micros_between
from kerbline.operators.ordering import (
    OrderedRows,
    ChunkedWindowFunction,
    following,
    key_total,
    position,
    previous,
)
from kerbline.operators.rows import last_per_key
from kerbline.schemas import EVENT_ORDER, SLOT_KEY


def order_slot_events(events: DataFrame) -> OrderedRows:
    """Order the events within each slot and add the ``occupied`` flag."""
    return OrderedRows.of(
        events.withColumn("occupied", is_entry()), SLOT_KEY, EVENT_ORDER
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each slot's latest event and its ``occupied`` flag, without a global sort."""
    slot_states = events.select(*SLOT_KEY, *EVENT_ORDER, is_entry().alias("occupied"))
    return last_per_key(slot_states, SLOT_KEY, EVENT_ORDER)


def is_run_start() -> Column:
    """Check whether ``occupied`` differs from ``was_occupied``. True for a slot's first event."""
    return ~F.equal_null("occupied", "was_occupied")


def find_run_starts(
    events: OrderedRows, **window_funcs: ChunkedWindowFunction
) -> OrderedRows:
    """Return the first event of each run of consecutive events with the same ``occupied`` flag.

    Adds ``was_occupied`` and any extra ``window_funcs``, evaluated over all events before filtering.
    """
    return events.scan(was_occupied=previous("occupied"), **window_funcs).where(
        is_run_start()
    )


def build_slot_runs(events: DataFrame) -> DataFrame:
    """Return one row per run of a slot's consecutive events with the same ``occupied`` flag.

    Each row is the run's first event, with a 1-based ``version``, the count of ``events``, and the
    event that ended it: ``end_event_id``, ``end_type`` and ``ended_at``, null for the last run.
    """
    runs = find_run_starts(
        order_slot_events(events), _nth=position(), _all=key_total(F.lit(1))
    ).scan(
        version=position(),
        end_event_id=following("event_id"),
        end_type=following("event_type"),
        ended_at=following("event_time"),
        _next_nth=following("_nth"),
    )
    run_length = F.coalesce("_next_nth", F.col("_all") + 1) - F.col("_nth")
    return (
        runs.to_frame()
        .withColumn("events", run_length)
        .drop("_nth", "_all", "_next_nth")
    )


def stays(events: DataFrame) -> DataFrame:
    """Return one row per stay, from an ``ENTRY`` into a free slot to its next non-entry event.

    An open stay has null end columns and a null ``duration_us``.
    """
    return (
        build_slot_runs(events)
        .where("occupied")
        .select(
            F.col("event_id").alias("entry_event_id"),
            *SLOT_KEY,
            F.col("event_time").alias("started_at"),
            "end_event_id",
            "end_type",
            "ended_at",
            micros_between("event_time", "ended_at").alias("duration_us"),
            (F.col("events") - 1).alias("repeated_entries"),
        )
    )
