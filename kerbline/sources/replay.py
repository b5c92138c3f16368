"""Replay a recorded table as a stream, to backfill or test a streaming job from historical data.

The table is split into batches by filters, so no sort is needed. Batch boundaries depend only on
the data and ``spark.kerbline.replayDeliveries``, never on the size of the cluster.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.files import Folder
from kerbline.functions.times import timestamp_literal
from kerbline.operators.rows import get_time_range
from kerbline.scratch import scratch_folder, scratch_path
from kerbline.session import get_replay_batch_count
from kerbline.sources.tables import repartition_across_cores, read_table


class Replay:
    """Writes rows to a streaming source directory, one batch at a time."""

    def __init__(
        self, rows: DataFrame, deliveries: Sequence[Column], source_dir: Folder
    ) -> None:
        self._rows = rows
        self._pending = list(enumerate(deliveries))
        self._arrived = source_dir

    @property
    def path(self) -> str:
        """The directory that the batches are written to."""
        return self._arrived.path

    def stream(self) -> DataFrame:
        """Read the written batches as a stream."""
        reader = self._arrived.spark.readStream.schema(self._rows.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def deliver(self) -> bool:
        """Write the next batch. Return ``False`` if no batches remain."""
        if not self._pending:
            return False
        batch_index, condition = self._pending.pop(0)
        batch_df = repartition_across_cores(
            self._rows.where(condition), self._rows.columns
        )
        batch_df.write.parquet((self._arrived / f"delivery={batch_index}").path)
        return True

    def play(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Replay all remaining batches, running the query to completion after each one.

        Every run after the first resumes from the job's checkpoint, as scheduled runs would.
        """
        started = False
        while self.deliver() or not started:
            start_query().awaitTermination()
            started = True


@contextmanager
def replayed(rows: DataFrame, deliveries: Sequence[Column]) -> Iterator[Replay]:
    """Yield a replay with one batch per filter, in a temporary directory scoped to the context."""
    with scratch_folder(rows.sparkSession, "replay") as replay_dir:
        yield Replay(rows, deliveries, replay_dir.make())


def in_any_order(log: DataFrame) -> list[Column]:
    """Return batch filters that assign log offsets round-robin, for order-independent jobs."""
    batch_count = get_replay_batch_count(log.sparkSession)
    return [F.pmod("log_offset", F.lit(batch_count)) == i for i in range(batch_count)]


def in_time_order(rows: DataFrame, time: str = "log_time") -> list[Column]:
    """Return batch filters that split a non-null timestamp column into equal intervals."""
    batch_count, (min_time, max_time) = get_replay_batch_count(
        rows.sparkSession
    ), get_time_range(rows, time)
    boundaries = [
        min_time + (max_time + 1 - min_time) * i // batch_count
        for i in range(1, batch_count)
    ]
    return _build_range_filters(
        [F.col(time) >= timestamp_literal(boundary) for boundary in boundaries]
    )


def in_log_order(log: DataFrame) -> list[Column]:
    """Return batch filters that evenly split the partitions' concatenated offset ranges."""
    batch_count = get_replay_batch_count(log.sparkSession)
    partition = F.col("log_partition")
    offset = F.col("log_offset")
    # Collects only one row per topic partition.
    offset_ranges = sorted(
        log.groupBy(partition).agg(F.min(offset), F.max(offset)).collect()
    )
    total_offsets = sum(
        max_offset + 1 - min_offset for _, min_offset, max_offset in offset_ranges
    )

    def is_at_or_after(position: int) -> Column:
        for partition_id, min_offset, max_offset in offset_ranges:
            if min_offset + position <= max_offset:
                return (partition > partition_id) | (partition == partition_id) & (
                    offset >= min_offset + position
                )
            position -= max_offset + 1 - min_offset
        return F.lit(False)

    return _build_range_filters(
        [
            is_at_or_after(total_offsets * i // batch_count)
            for i in range(1, batch_count)
        ]
    )


def replay_log(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str, str], StreamingQuery],
    build_batch_filters: Callable[[DataFrame], list[Column]] = in_any_order,
) -> str:
    """Replay the log through ``start_query(records, target, checkpoint)``; return the target."""
    target = scratch_path(spark, "target")
    checkpoint = scratch_path(spark, "checkpoint")
    log = read_table(spark, data_dir, "event_log")
    with replayed(log, build_batch_filters(log)) as replay:
        replay.play(lambda: start_query(replay.stream(), target, checkpoint))
    return target


def _build_range_filters(lower_bounds: list[Column]) -> list[Column]:
    bounds = [F.lit(True), *lower_bounds, F.lit(False)]
    return [
        reached_start & ~reached_end for reached_start, reached_end in pairwise(bounds)
    ]
