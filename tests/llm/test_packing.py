"""Tests that packing places each token exactly once, leaves no gaps and balances sequence costs."""

import random
import zlib

import numpy as np

from kerbline.llm import jobs
from kerbline.llm.packing import (
    assemble_sequences,
    attention_cost,
    pack_documents,
    place,
)
from tests.llm.support import documents, generate_text
from tests.support import group_rows, collect_rows, table_rows, collect_sorted_values


def assert_contiguous(rows, offset_col):
    lengths = [row["length"] for row in sorted(rows, key=lambda row: row[offset_col])]
    assert sorted(row[offset_col] for row in rows) == [0, *np.cumsum(lengths)[:-1]]
    return sum(lengths)


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    # Both sequences hold 6 tokens before the last piece is placed, but one long piece costs more.
    sequence_by_doc = {
        piece.doc: piece.sequence for piece in place([3, 6, 2, 3], 10, break_even=1)
    }
    assert sequence_by_doc == {1: 0, 0: 1, 3: 1, 2: 1}


def test_splits_document_only_when_no_sequence_has_capacity():
    pieces = sorted(piece[:3] for piece in place([6, 6, 6], 9, break_even=1))
    assert pieces == [(0, 0, 6), (1, 0, 6), (2, 0, 3), (2, 3, 3)]


def test_balances_costs_better_than_sequential_packing():
    sizes = [random.Random(seed).randrange(1, 40) ** 2 for seed in range(2000)]
    _, _, lengths, sequences, _ = np.array(list(place(sizes, 2048, 512))).T
    balanced_costs = np.bincount(sequences, attention_cost(lengths, 512))
    boundaries = np.union1d(np.cumsum(sizes), np.arange(0, sum(sizes), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, attention_cost(np.diff(boundaries), 512)
    )
    assert len(balanced_costs) == len(sequential_costs)
    assert (
        balanced_costs.std() < 0.8 * sequential_costs.std()
        and balanced_costs.max() <= sequential_costs.max()
    )


def test_packs_recorded_documents_losslessly_with_minimal_padding(
    spark, medium_dir, library_ids
):
    rows = collect_rows(jobs.packed_pieces(spark, medium_dir))
    pieces_by_doc = group_rows(rows, lambda row: row["doc_id"])
    for doc in table_rows(medium_dir, "documents"):
        token_ids, pieces = np.array(
            [*library_ids(doc["text"]), 1], "<u4"
        ), pieces_by_doc.pop(doc["doc_id"])
        assert (
            assert_contiguous(pieces, "start")
            == len(token_ids)
            == pieces[0]["doc_tokens"]
        )
        for piece in pieces:
            assert piece["ids_crc32"] == zlib.crc32(
                token_ids[piece["start"] :][: piece["length"]]
            )
    sequences = group_rows(rows, lambda row: row["sequence_id"]).values()
    sequence_lengths = [assert_contiguous(pieces, "offset") for pieces in sequences]
    assert (
        not pieces_by_doc
        and max(sequence_lengths) == 2048
        and np.mean(sequence_lengths) > 0.995 * 2048
    )


def test_packing_edge_cases_is_independent_of_partitioning(
    spark, vocabulary, library_ids
):
    texts = [
        None,
        "",
        "twice",
        "twice",
        generate_text(0, 30_000),
        *(generate_text(n, 9) for n in range(40)),
    ]
    docs = documents(spark, texts, ids=[0, None, 2, 2, *range(3, 44)])
    baseline_df, repartitioned_df = (
        pack_documents(df, vocabulary, capacity=64, pool_bytes=50_000)
        for df in (docs, docs.repartition(5))
    )
    pieces = collect_sorted_values(
        baseline_df, "doc_id", "start", "length", "sequence_id", "offset", "tokens"
    )
    assert pieces == collect_sorted_values(
        repartitioned_df, "doc_id", "start", "length", "sequence_id", "offset", "tokens"
    )
    assert sum(piece[2] for piece in pieces) == sum(
        len(library_ids(text)) + 1 for text in texts
    )
    assert [piece[:3] for piece in pieces[:2]] == [(None, 0, 1), (0, 0, 1)]
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, vocabulary):
    def pack_and_assemble(*texts):
        [row] = collect_rows(
            assemble_sequences(
                pack_documents(documents(spark, texts), vocabulary, 8), 8, 7
            )
        )
        return np.frombuffer(row["tokens"], "<u4").tolist(), row["lengths"]

    assert pack_and_assemble("a", "") == ([64, 1, 1, 7, 7, 7, 7, 7], [2, 1])
    assert pack_and_assemble("a", "b") == ([64, 1, 65, 1], [2, 2])
