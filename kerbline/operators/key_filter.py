"""A Bloom filter backed by a DataFrame, so that it can scale beyond a single machine.

Each key sets eight bits in one block of four 64-bit words (a blocked Bloom filter; Putze, Sanders
and Singler, 2007). The filter is built with a grouped ``bit_or`` and probed with a join on the
block index. At 16 keys per 40-byte row, it uses 2.5 bytes per key and has a false positive rate of
about 0.15%.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.scratch import materialize

KEYS_PER_BLOCK = 16
FALSE_POSITIVE_RATE = 0.0015
_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BITS_PER_WORD = 2

BLOCK_COLUMNS = ("block", *_WORDS)

HashFunction = Callable[..., Column]


@dataclass(frozen=True)
class BloomFilter:
    """A filter on the ``key`` columns with ``block_count`` blocks. Empty blocks are not stored."""

    blocks: DataFrame
    block_count: int
    key: Sequence[str]
    block_hash: HashFunction = F.xxhash64

    @classmethod
    def of(cls, keys: DataFrame, key_count: int) -> BloomFilter:
        """Build a filter sized for ``key_count`` rows, using all columns of ``keys`` as the key."""
        return cls._build(keys, get_block_count(key_count), F.xxhash64)

    @classmethod
    def along_partitions(cls, keys: DataFrame, max_blocks: int) -> BloomFilter:
        """Build a filter of at most ``max_blocks`` blocks, aligned with Spark's hash partitioning.

        If the input is already partitioned by key, each block is fully built before the shuffle.
        """
        num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls._build(
            keys, max_blocks // num_partitions * num_partitions or max_blocks, F.hash
        )

    @classmethod
    def _build(
        cls, keys: DataFrame, block_count: int, block_hash: HashFunction
    ) -> BloomFilter:
        blocks = keys.groupBy(
            get_block_index(keys.columns, block_count, block_hash).alias("block")
        ).agg(
            *[
                F.bit_or(_build_bit_mask(keys.columns, i)).alias(word)
                for i, word in enumerate(_WORDS)
            ]
        )
        return cls(materialize(blocks), block_count, keys.columns, block_hash)

    def broadcast(self) -> BloomFilter:
        """Return a copy with a broadcast hint. The caller must check that the filter fits."""
        return replace(self, blocks=F.broadcast(self.blocks))

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_present``, where false means definitely absent. Assumes no hot keys."""
        maybe_present = F.lit(True)
        for i, word in enumerate(_WORDS):
            mask = _build_bit_mask(self.key, i)
            maybe_present &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        return (
            df.withColumn(
                "block", get_block_index(self.key, self.block_count, self.block_hash)
            )
            .join(self.blocks, "block", "left")
            .select(*df.columns, maybe_present.alias("maybe_present"))
        )


def get_block_count(key_count: int) -> int:
    """Return the block count for ``key_count`` keys, an upper bound on the filter's row count."""
    return key_count // KEYS_PER_BLOCK + 1


def get_block_index(
    key_columns: Sequence[str], block_count: int, block_hash: HashFunction = F.xxhash64
) -> Column:
    """Return the index of the block that a key hashes to."""
    return F.pmod(block_hash(*key_columns), F.lit(block_count))


def _build_bit_mask(key_columns: Sequence[str], word_index: int) -> Column:
    """Build a key's mask for one word, taking each bit position from six bits of a second hash."""
    bit_hash = F.xxhash64(*key_columns, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for slice_index in range(
        word_index * _BITS_PER_WORD, (word_index + 1) * _BITS_PER_WORD
    ):
        bit = F.shiftright(bit_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask
