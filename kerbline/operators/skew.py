"""Detect skewed keys that have too many rows for one task.

A key is hot if it has at least twice the target rows per task, which is the table's rows per core
clamped to limits. Hot keys are processed in splits. Sampling only affects how work is distributed,
never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.session import get_parallelism, get_max_rows_per_split

# Beyond this count, splits grow in size instead of number. This bounds every sample, split point
# list and hot-key list regardless of table size.
MAX_SPLITS = 50_000
# Below this, splitting a key takes longer than processing it in one task.
_MIN_ROWS_PER_TASK = 10_000
# Splits are hash-partitioned across tasks, so use several per core to balance the load.
_SPLITS_PER_CORE = 8
_SAMPLES_PER_SPLIT = 32

KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class SkewSample:
    """A bounded sample of a skewed table, in which ``per_piece`` rows represent one split."""

    sample: DataFrame
    per_piece: int
    pieces_by_key_hash: dict[int, int]


def key_hash(keys: Sequence[str]) -> Column:
    """Return a null-safe hash of the key columns, or a constant if ``keys`` is empty."""
    return F.xxhash64(F.lit(0), *keys).alias(KEY_HASH)


def detect_skew(df: DataFrame, keys: Sequence[str]) -> SkewSample | None:
    """Count and sample ``df`` to detect hot keys. Return None if there are none."""
    spark = df.sparkSession
    total_rows = df.count()

    def clamp_size(num_rows: int) -> int:
        return max(
            min(num_rows, get_max_rows_per_split(spark)), total_rows // MAX_SPLITS
        )

    rows_per_core = max(total_rows // get_parallelism(spark), _MIN_ROWS_PER_TASK)
    rows_per_task = clamp_size(rows_per_core)
    split_size = clamp_size(rows_per_core // _SPLITS_PER_CORE)
    if total_rows < 2 * rows_per_task:
        return None

    samples_per_split = min(_SAMPLES_PER_SPLIT, split_size)
    sample = df.sample(fraction=samples_per_split / split_size, seed=0)
    hot_keys = (
        sample.groupBy(key_hash(keys))
        .agg(F.floor(F.count("*") / samples_per_split).alias("pieces"))
        .where(F.col("pieces") * split_size >= 2 * rows_per_task)
        .collect()
    )
    return SkewSample(sample, samples_per_split, dict(hot_keys)) if hot_keys else None
