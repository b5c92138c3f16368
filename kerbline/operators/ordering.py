"""Skew-tolerant window functions.

A standard window processes each key in one task, so a noisy sensor, a large lot or a log partition
would cause a straggler. :class:`OrderedRows` splits hot keys into ordered chunks, materializes them
once, evaluates the window within each chunk and carries one summary per chunk across boundaries.
The results match those of a standard window, which is used directly for all other keys.

    runs = (
        OrderedRows.of(events, ["lot_id", "slot_id"], ["event_time", "event_id"])
        .scan(prev_type=previous("event_type"), row_num=position())
        .to_frame()
    )
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.operators.skew import KEY_HASH, SkewSample, detect_skew, key_hash
from kerbline.scratch import materialize

# The id of a row's hot key, and the index of its chunk within that key.
_HOT_KEY_COL = "_hot"
_CHUNK_COL = "_piece"


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be evaluated across chunk boundaries.

    ``summary`` aggregates a chunk, given its rows' sort key. ``carry`` combines the summaries of a
    key's chunks into the state that each chunk needs from the others. ``value`` computes the result
    within a chunk from that carry, which is null for a key that is not split.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]


def previous(value: Column | str) -> ChunkedWindowFunction:
    """Return the value from the key's previous row (lag), or null on its first row."""
    return ChunkedWindowFunction(
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda last, window: F.lag(last).over(window),
        value=lambda carry, window: F.call_function("lag", value, F.lit(1), carry).over(
            window
        ),
    )


def following(value: Column | str) -> ChunkedWindowFunction:
    """Return the value from the key's next row (lead), or null on its last row."""
    return ChunkedWindowFunction(
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first, window: F.lead(first).over(window),
        value=lambda carry, window: F.call_function(
            "lead", value, F.lit(1), carry
        ).over(window),
    )


def position() -> ChunkedWindowFunction:
    """Return the 1-based row number within each key."""
    return ChunkedWindowFunction(
        summary=lambda _: F.count("*"),
        carry=lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        value=lambda carry, window: F.row_number().over(window).cast("long")
        + _zero_if_null(carry),
    )


def running_sum(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative sum of a non-null value per key, including the current row."""
    return ChunkedWindowFunction(
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        value=lambda carry, window: F.sum(value).over(_cumulative_frame(window))
        + _zero_if_null(carry),
    )


def running_max(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative maximum per key, including the current row and ignoring nulls."""
    return _chunked_max(value, _cumulative_frame)


def running_min(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative minimum per key, including the current row and ignoring nulls."""
    return ChunkedWindowFunction(
        summary=lambda _: F.min(value),
        carry=lambda minimums, window: F.min(minimums).over(_preceding_frame(window)),
        value=lambda carry, window: F.least(
            F.min(value).over(_cumulative_frame(window)), carry
        ),
    )


def earlier_max(value: Column | str) -> ChunkedWindowFunction:
    """Return the cumulative maximum per key, excluding the current row and ignoring nulls."""
    return _chunked_max(value, _preceding_frame)


def key_total(value: Column | str) -> ChunkedWindowFunction:
    """Return the sum of a non-null value over all rows of each key."""
    return ChunkedWindowFunction(
        summary=lambda _: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        value=lambda carry, window: F.coalesce(
            carry, F.sum(value).over(_unbounded_frame(window))
        ),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Successive scans share one shuffle and one sort.

    ``pieces`` holds the rows of keys that are split into chunks, and ``whole`` holds the rest.
    """

    whole: DataFrame
    pieces: DataFrame | None
    keys: list[str]
    order: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        drawn_from: DataFrame | None = None,
    ) -> OrderedRows:
        """Order ``df`` by columns that uniquely identify a row within a key. Keys must be non-null.

        If ``keys`` is empty, the ordering is global.

        Hot keys are detected by counting and sampling ``df``, which should be cheap to read. If it
        is expensive to compute, pass its source table as ``drawn_from`` to sample that instead.
        The source must have the same key and order columns and at least the same rows.
        """
        keys, order_by = list(keys), list(order_by)
        skew = detect_skew(
            (df if drawn_from is None else drawn_from).select(*keys, *order_by), keys
        )
        chunked_df = None
        if skew:
            df = df if drawn_from is None else materialize(df)
            df, chunked_df = _split_hot_keys(df, skew, keys, order_by)
        if keys:
            df = df.repartition(*keys)
        # Add a hash because Spark's fast sort prefix is eight bytes, which lot ids tend to share.
        return cls(df.select("*", key_hash(keys)), chunked_df, keys, order_by)

    def scan(self, **window_funcs: ChunkedWindowFunction) -> OrderedRows:
        """Add one column per window function."""
        window = Window.partitionBy(KEY_HASH, *self.keys).orderBy(*self.order)
        columns = {
            name: func.value(F.lit(None), window) for name, func in window_funcs.items()
        }
        chunked_df = (
            None
            if self.pieces is None
            else _scan_chunks(self.pieces, self.order, window_funcs)
        )
        return replace(self, whole=self.whole.withColumns(columns), pieces=chunked_df)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows. Later scans see only those that match."""
        chunked_df = None if self.pieces is None else self.pieces.where(condition)
        return replace(self, whole=self.whole.where(condition), pieces=chunked_df)

    def to_frame(self) -> DataFrame:
        """Return the rows as a DataFrame, including all columns added by scans."""
        unsplit_df = self.whole.drop(KEY_HASH)
        return (
            unsplit_df
            if self.pieces is None
            else unsplit_df.unionByName(self.pieces.drop(_HOT_KEY_COL, _CHUNK_COL))
        )


def _split_hot_keys(
    df: DataFrame, skew: SkewSample, keys: list[str], order_by: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of unsplit keys, and the rows of split keys with their chunk ids."""
    # Safe to broadcast: skew.MAX_SPLITS bounds the total number of split points.
    split_points = _find_split_points(skew, keys, order_by)
    if keys:
        unsplit_df = df.join(F.broadcast(split_points.select(*keys)), keys, "left_anti")
        hot_df = df.join(F.broadcast(split_points), keys)
    else:
        unsplit_df = df.limit(0)
        hot_df = df.withColumns(
            {name: split_points.select(name).scalar() for name in split_points.columns}
        )
    return unsplit_df, materialize(
        _assign_chunk_ids(hot_df, order_by, max(skew.pieces_by_key_hash.values()))
    )


def _find_split_points(
    skew: SkewSample, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return one row per large key with ``_cuts``, the sort keys at which a new chunk starts."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return materialize(
        skew.sample.withColumn("_rank", rank)
        .where(F.col("_rank") % skew.per_piece == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_cuts"))
        .withColumn(_HOT_KEY_COL, F.monotonically_increasing_id())
    )


def _assign_chunk_ids(
    df: DataFrame, order_by: list[str], max_split_points: int
) -> DataFrame:
    """Count the ``_cuts`` at or before each row by binary search, one projection per iteration."""
    chunk_id = F.col(_CHUNK_COL)
    df = df.withColumn(_CHUNK_COL, F.lit(0))
    for power in reversed(range(max_split_points.bit_length())):
        candidate_id = chunk_id + 2**power
        at_or_after_split = F.get("_cuts", candidate_id - 1) <= F.struct(*order_by)
        df = df.withColumn(
            _CHUNK_COL, F.when(at_or_after_split, candidate_id).otherwise(chunk_id)
        )
    return df.drop("_cuts")


def _scan_chunks(
    df: DataFrame, order_by: list[str], window_funcs: dict[str, ChunkedWindowFunction]
) -> DataFrame:
    funcs_by_carry_col = {f"_carry_{name}": func for name, func in window_funcs.items()}
    key_window = Window.partitionBy(_HOT_KEY_COL).orderBy(_CHUNK_COL)
    # Materialize the carry values so that later scans do not recompute them.
    carry_df = materialize(
        df.groupBy(_CHUNK_COL, _HOT_KEY_COL)
        .agg(
            *[
                func.summary(F.struct(*order_by)).alias(c)
                for c, func in funcs_by_carry_col.items()
            ]
        )
        .withColumns(
            {
                c: func.carry(F.col(c), key_window)
                for c, func in funcs_by_carry_col.items()
            }
        )
    )
    chunk_window = Window.partitionBy(_CHUNK_COL, _HOT_KEY_COL).orderBy(*order_by)
    columns = {
        name: func.value(F.col(f"_carry_{name}"), chunk_window)
        for name, func in window_funcs.items()
    }
    # Safe to broadcast: one row per chunk, and skew.MAX_SPLITS bounds the number of chunks.
    joined_df = df.join(F.broadcast(carry_df), [_HOT_KEY_COL, _CHUNK_COL], "left")
    return joined_df.withColumns(columns).drop(*funcs_by_carry_col)


def _chunked_max(
    value: Column | str, frame: Callable[[WindowSpec], WindowSpec]
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        summary=lambda _: F.max(value),
        carry=lambda maximums, window: F.max(maximums).over(_preceding_frame(window)),
        value=lambda carry, window: F.greatest(F.max(value).over(frame(window)), carry),
    )


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
