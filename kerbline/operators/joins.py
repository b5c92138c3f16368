"""Size-aware joins that broadcast small inputs and fall back to salting or Bloom filtering."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from kerbline.operators.key_filter import BLOCK_COLUMNS, BloomFilter, get_block_count
from kerbline.operators.skew import KEY_HASH, SkewSample, detect_skew, key_hash
from kerbline.session import get_broadcast_threshold

# Estimated size of a row in a broadcast hash table, excluding variable-length data.
_BYTES_PER_ROW = 32
_BYTES_PER_COLUMN = 8

# Maximum Bloom filter load, as a multiple of capacity. It still rejects two thirds of absent keys.
_MOST_CROWDING = 4


class TableSize(NamedTuple):
    """A table's row count and whether it fits within the session's broadcast threshold."""

    rows: int
    fits_broadcast: bool


def measure(df: DataFrame) -> TableSize:
    """Count rows and estimate their size in bytes, including nested values, in one pass."""
    row_bytes = F.lit(_BYTES_PER_ROW)
    for field in df.schema:
        row_bytes += _estimate_value_bytes(F.col(field.name), field.dataType)
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return TableSize(
        row_count, (total_bytes or 0) <= get_broadcast_threshold(df.sparkSession)
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join possibly skewed ``facts`` to a lookup table with few rows per key.

    The lookup is broadcast if it fits. Otherwise each hot key is salted across as many tasks as it
    needs, and only the lookup rows for hot keys are replicated. Hot keys are detected by sampling
    ``facts``; if that is expensive to compute, pass its source table as ``drawn_from``.
    """
    keys = list(keys)
    if measure(lookup).fits_broadcast:
        return facts.join(F.broadcast(lookup), keys, how)
    skew = detect_skew(facts if drawn_from is None else drawn_from, keys)
    return (
        _salted_join(facts, lookup, keys, how, skew)
        if skew
        else facts.join(lookup, keys, how)
    )


def semi_join(table: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the rows of a large table that match a row of ``lookup_keys`` on all its columns.

    When ``lookup_keys`` is small, as in a micro-batch, the table is scanned without a shuffle.
    """
    size = measure(lookup_keys)
    if size.fits_broadcast:
        matched = table.join(F.broadcast(lookup_keys), lookup_keys.columns, "left_semi")
    else:
        matched = _apply_bloom_filter(table, lookup_keys, size.rows).join(
            lookup_keys, lookup_keys.columns, "left_semi"
        )
    return matched.select(*table.columns)


def anti_join(df: DataFrame, keys: Sequence[str], table: DataFrame) -> DataFrame:
    """Return the rows whose key is absent from a large table. Keys must be unique on both sides.

    An anti-join can broadcast only its right side, which is the large table here. For a small
    batch, first semi-join the table down to the batch's keys, then anti-join against that result.
    """
    keys = list(keys)
    lookup_keys = df.select(*keys)
    table = table.select(*keys)
    size = measure(lookup_keys)
    if size.fits_broadcast:
        candidates = F.broadcast(
            table.join(F.broadcast(lookup_keys), keys, "left_semi")
        )
    else:
        candidates = _apply_bloom_filter(table, lookup_keys, size.rows)
    return df.join(candidates, keys, "left_anti").select(*df.columns)


def _apply_bloom_filter(
    table: DataFrame, lookup_keys: DataFrame, key_count: int
) -> DataFrame:
    """Prefilter ``table`` with a Bloom filter of ``lookup_keys``, if the filter can be broadcast.

    Only about ``key_count`` rows are then shuffled, instead of the whole table. A moderately
    oversized filter is built with fewer blocks, at the cost of a higher false positive rate.
    """
    max_blocks = get_broadcast_threshold(table.sparkSession) // _estimate_row_bytes(
        BLOCK_COLUMNS
    )
    if (
        get_block_count(key_count) > _MOST_CROWDING * max_blocks
        or table.count() <= key_count
    ):
        return table
    bloom_filter = BloomFilter.along_partitions(
        lookup_keys, min(get_block_count(key_count), max_blocks)
    )
    probed = bloom_filter.broadcast().probe(table)
    return probed.where("maybe_present").drop("maybe_present")


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, skew: SkewSample
) -> DataFrame:
    split_counts = skew.pieces_by_key_hash
    hot_keys = facts.sparkSession.createDataFrame(
        pa.table({KEY_HASH: list(split_counts), "_ways": list(split_counts.values())})
    )

    def with_split_count(df: DataFrame) -> DataFrame:
        # Safe to broadcast: skew.MAX_SPLITS bounds the number of hot keys.
        return df.select("*", key_hash(keys)).join(
            F.broadcast(hot_keys), KEY_HASH, "left"
        )

    split_count = F.coalesce("_ways", F.lit(1))
    # Derive the salt from the row's values so that a retried task sends it to the same partition.
    salt = F.pmod(F.xxhash64(*facts.columns), split_count)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), split_count - 1))
    salted_facts = with_split_count(facts).select(*facts.columns, salt.alias("_salt"))
    replicated_lookup = with_split_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    def sum_item_bytes(items: Column, item_type: DataType) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            items, zero, lambda acc, x: acc + _estimate_value_bytes(x, item_type)
        )

    match data_type:
        case StringType() | BinaryType():
            sizes = [F.octet_length(value)]
        case ArrayType(elementType=element_type):
            sizes = [sum_item_bytes(value, element_type)]
        case MapType(keyType=key_type, valueType=value_type):
            sizes = [
                sum_item_bytes(F.map_keys(value), key_type),
                sum_item_bytes(F.map_values(value), value_type),
            ]
        case StructType():
            sizes = [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ]
        case _:
            sizes = []
    return sum(map(F.zeroifnull, sizes), F.lit(_BYTES_PER_COLUMN).cast("long"))


def _estimate_row_bytes(columns: Sequence[str]) -> int:
    return _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(columns)
