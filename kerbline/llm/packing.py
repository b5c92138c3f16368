"""Pack documents into training sequences with balanced compute cost.

A piece of ``n`` tokens costs ``n + n**2 / break_even``: the linear layers plus attention within the
piece. Documents are partitioned into pools of bounded size. Each pool allocates the minimum number
of sequences for its tokens, then assigns each piece, longest first, to the lowest-cost sequence
with enough remaining capacity.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.bpe import Encoder
from kerbline.llm.texts import POOL_BYTES, lengths_to_offsets, pack_binary, assign_pools
from kerbline.llm.vocabulary import Vocabulary

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Length at which attention costs as much as the rest of the model: 6 x a model width of 1024.
BREAK_EVEN_TOKENS = 6144

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, tokens binary"
)
_TOKEN_DTYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """Assignment of one piece to a sequence. ``doc`` is the document's index within its pool."""

    doc: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT,
    break_even: float = BREAK_EVEN_TOKENS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``eod_id`` and pack the token IDs into sequences.

    Returns one row per piece. A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``,
    beginning at ``start``. It is placed at ``offset`` in ``sequence_id``, and ``tokens`` holds its
    IDs as little-endian 32-bit integers. A document is split only if it exceeds ``capacity`` or
    fits in no sequence, so each pool needs less than one sequence of padding in total. The texts
    are shuffled once.

    A null or empty text yields only ``eod_id``. Duplicate rows are each packed, and a null
    ``doc_id`` is preserved. Ties on length are broken by ``doc_id``, so the result does not depend
    on the partitioning. Other columns are ignored, and empty input returns no rows.
    """
    encoder = Encoder(vocabulary)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = encoder(pool["text"])
        offsets = encoded.offsets.to_numpy()
        tokens = np.insert(encoded.values.to_numpy(), offsets[1:], eod_id).astype(
            _TOKEN_DTYPE
        )
        doc_lengths = np.diff(offsets).astype(np.int64) + 1
        placements = Placement(
            *np.array(sorted(place(doc_lengths.tolist(), capacity, break_even))).T
        )
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(placements.doc),
                "start": placements.start,
                "length": placements.length,
                "doc_tokens": doc_lengths[placements.doc],
                "sequence_id": (key[0].as_py() << 32) + placements.sequence,
                "offset": placements.offset,
                "cost": attention_cost(placements.length, break_even),
                "tokens": pack_binary(tokens, lengths_to_offsets(placements.length)),
            }
        )

    texts, _ = assign_pools(docs, pool_bytes)
    utf8_texts = texts.withColumn("text", F.make_valid_utf8("text"))
    return utf8_texts.groupBy("pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens``, piece ``lengths`` and total ``cost``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("listagg(tokens) WITHIN GROUP (ORDER BY offset)").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "length")))["length"].alias(
            "lengths"
        ),
        F.sum("cost").alias("cost"),
    )
    padding = F.lit(np.array(pad_id, _TOKEN_DTYPE).tobytes())
    padded = F.rpad("tokens", capacity * _TOKEN_DTYPE.itemsize, padding)
    is_power_of_two = F.bit_count(F.octet_length("tokens")) == 1
    return sequences.withColumn(
        "tokens", F.when(is_power_of_two, F.col("tokens")).otherwise(padded)
    )


def attention_cost(length, break_even: float):
    """Return a piece's compute cost, in units of one token's pass through the linear layers."""
    return length + length * length / break_even


def place(
    doc_lengths: list[int], capacity: int, break_even: float
) -> Iterator[Placement]:
    """Bin-pack documents of the given lengths into the minimum number of sequences."""
    pieces = [
        (-min(capacity, doc_length - start), doc_idx, start)
        for doc_idx, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, capacity)
    ]
    heapq.heapify(pieces)
    # Sequences stay in this heap, least full first, until the remaining pieces are short enough to fit.
    pending = [
        (0, 0.0, sequence_idx)
        for sequence_idx in range(-(-sum(doc_lengths) // capacity))
    ]
    available: list[tuple[float, int, int]] = []
    while pieces:
        neg_length, doc_idx, start = heapq.heappop(pieces)
        piece_length = -neg_length
        while pending and pending[0][0] + piece_length <= capacity:
            used_tokens, cost, sequence_idx = heapq.heappop(pending)
            heapq.heappush(available, (cost, used_tokens, sequence_idx))
        if available:
            cost, used_tokens, sequence_idx = heapq.heappop(available)
        else:
            used_tokens, cost, sequence_idx = heapq.heappop(pending)
        placed_length = min(piece_length, capacity - used_tokens)
        if placed_length < piece_length:
            heapq.heappush(
                pieces, (placed_length - piece_length, doc_idx, start + placed_length)
            )
        yield Placement(doc_idx, start, placed_length, sequence_idx, used_tokens)
        cost += attention_cost(placed_length, break_even)
        heapq.heappush(pending, (used_tokens + placed_length, cost, sequence_idx))
