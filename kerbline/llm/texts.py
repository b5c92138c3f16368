"""Utilities for passing texts to NumPy in size-limited batches.

A batch is a flat byte array plus *offsets*: text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
Texts are never split, so a long text can push a batch over the target size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2**21
POOL_BYTES = 2**22
SPACE = ord(" ")

# The odd integer nearest to 2**64 divided by the golden ratio; multiplying by it mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits short rows; with documents, each worker would hold tens of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing nulls as empty strings.

    All such UDFs in the same projection share a Python worker.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_batches(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)(text_or_empty(text))


def assign_pools(
    docs: DataFrame, pool_bytes: int = POOL_BYTES
) -> tuple[DataFrame, int]:
    """Hash documents into pools of about ``pool_bytes`` each.

    Returns a DataFrame of ``doc_id``, ``text`` and ``pool``, and the number of pools. The hash
    depends only on the row, so assignment is stable across repartitioning and task retries, and
    duplicate texts or texts from one source are spread across all pools.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    # Add a per-row overhead, since empty texts also use memory.
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_pools = total_bytes // pool_bytes + 1
    return (
        texts.withColumn("pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools))),
        n_pools,
    )


def iter_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``batch_bytes`` bytes."""
    batch_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // batch_bytes
    )
    for start, end in pairwise(find_run_offsets(batch_ids)):
        yield texts[start:end]


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary values to a flat ``dtype`` array and offsets into it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def pack_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``items`` into a binary value. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive slices with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_normalization_table(is_separator: Callable[[bytes], bool]) -> np.ndarray:
    """Build a byte lookup table that lowercases A-Z and maps ASCII separators to spaces."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[[byte for byte in range(128) if is_separator(bytes([byte]))]] = SPACE
    return table


def hash_words(
    texts: pa.Array, normalization_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every normalized word, and the per-text offsets.

    ``normalization_table`` comes from :func:`build_normalization_table`.
    """
    data, offsets = unpack_binary(texts)
    # Insert a space before each text and at the end so that words cannot span two texts.
    data = np.insert(normalization_table[data], offsets, SPACE)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = pack_binary(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[words.indices.to_numpy()], starts.searchsorted(
        offsets + np.arange(len(offsets))
    )


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of the next element."""
    mixed = hashes * GOLDEN_RATIO_64
    return (mixed ^ (mixed >> np.uint64(29))) + next_hashes


def deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each slice's distinct hashes and the new offsets. Sorts the input slices in place."""
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return hashes[unique_idx], unique_idx.searchsorted(offsets)
