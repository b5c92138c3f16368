"""Exact Jaccard self-join on word n-grams, implemented as a T-occurrence search.

A match must appear in at least T of a document's posting lists. DivideSkip (Li, Lu and Lu, 2008)
excludes the L longest lists, heap-merges the rest while skipping values that cannot occur
T - L times, and looks up the remaining candidates in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.inverted_lists import InvertedIndex, Query
from kerbline.llm.set_join import (
    SHARD_TOKENS,
    deduplicate_similar_sets,
    link_similar_sets,
)
from kerbline.llm.texts import (
    POOL_BYTES,
    deduplicate_hashes,
    lengths_to_offsets,
    combine_hashes,
    build_normalization_table,
    hash_words,
    concat_ranges,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75

_NORMALIZATION_TABLE = build_normalization_table(bytes.isspace)
# Cost of a binary search probe relative to merging. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


def jaccard_join(
    docs: DataFrame,
    ngram_size: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    pool_bytes: int = POOL_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``n_links`` (the number of other
    rows directly linked) and ``component_id`` (the smallest ``doc_id`` in the connected component).
    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are compared by 64-bit hash.

    A text with fewer than ``ngram_size`` words yields one shingle. A null or blank text has no
    shingles and no links. Texts are never truncated, and the threshold is inclusive. Duplicate rows
    are retained and linked as copies. A row with a null ``doc_id`` can be linked, but never
    supplies the component ID. Other columns are ignored, and empty input returns no rows.
    """
    build_sets = partial(shingle_sets, width=ngram_size)
    linked = link_similar_sets(
        docs, build_sets, divide_skip, threshold, pool_bytes, shard_tokens
    )
    return linked.withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame,
    ngram_size: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    pool_bytes: int = POOL_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`jaccard_join` component.

    Uses the same search but does not count links, which avoids most comparisons within large
    clusters of near duplicates.

    All columns are preserved. A null ``doc_id`` sorts last, and ties on ``doc_id`` are broken
    deterministically by row values. Unrelated texts are all retained even if they share an ID.
    Texts without words are retained once per ID and text. Empty input returns no rows.
    """
    build_sets = partial(shingle_sets, width=ngram_size)
    return deduplicate_similar_sets(
        docs, build_sets, divide_skip, threshold, pool_bytes, shard_tokens
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
    word_hashes, offsets = hash_words(texts, _NORMALIZATION_TABLE)
    lengths = np.diff(offsets)
    # Zero-pad every text so that a short text still produces one full-width shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = concat_ranges(
        offsets[:-1] + (width - 1) * np.arange(len(lengths)), shingle_counts
    )
    shingles = padded[starts]
    for shift in range(1, width):
        shingles = combine_hashes(shingles, padded[shift:][starts])
    return deduplicate_hashes(shingles, lengths_to_offsets(shingle_counts))


def divide_skip(index: InvertedIndex, query: Query) -> np.ndarray:
    """Return the indexed sets that meet the required overlap with the query."""
    max_list_length = query.ends[-1] - query.starts[-1]
    num_long_lists = int(
        query.least_overlap / (_PROBE_COST * math.log2(max_list_length) + 1)
    )
    num_long_lists = min(num_long_lists, query.least_overlap - 1)
    num_short_lists = len(query.lists) - num_long_lists
    spans = zip(
        query.starts[:num_short_lists].tolist(), query.ends[:num_short_lists].tolist()
    )
    matches = merge_skip(
        index.member_list, list(spans), query.least_overlap - num_long_lists
    )
    candidates, overlaps = np.array(matches, np.int64).reshape(-1, 2).T
    return index.verified(query, candidates, overlaps, num_short_lists)


def merge_skip(
    postings: list[int], spans: list[tuple[int, int]], min_count: int
) -> list[tuple[int, int]]:
    """Return ``(value, count)`` for each value that appears in at least ``min_count`` lists.

    Each span selects one sorted posting list, ``postings[start:end]``.
    """
    heap = [(postings[start], start, end) for start, end in spans]
    heapq.heapify(heap)
    matches = []
    while len(heap) >= min_count:
        min_value, count = heap[0][0], 0
        while heap and heap[0][0] == min_value:
            _, pos, end = heap[0]
            count, pos = count + 1, pos + 1
            if pos < end:
                heapq.heapreplace(heap, (postings[pos], pos, end))
            else:
                heapq.heappop(heap)
        if count >= min_count:
            matches.append((min_value, count))
        elif len(heap) >= min_count:
            # Values below the head of the min_count-th list cannot reach min_count, so skip them.
            lagging_cursors = [heapq.heappop(heap) for _ in range(min_count - 1)]
            target = heap[0][0]
            for _, pos, end in lagging_cursors:
                if (pos := bisect_left(postings, target, pos, end)) < end:
                    heapq.heappush(heap, (postings[pos], pos, end))
    return matches
