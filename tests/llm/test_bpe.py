"""Test BPE encoding and decoding against the tokenizers library. Edge-case texts are synthetic."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import bpe, jobs
from kerbline.llm.vocabulary import LETTER, Vocabulary, load_vocabulary
from tests.llm.support import documents
from tests.support import plan_of, collect_rows, table_rows, collect_sorted_values

FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "S",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
        "\x85",
        "\0",
    ),
    *(
        "é",
        "1",
        "٣",
        "a",
        "aa",
        "!",
        "=",
        "中",
        "😀",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's",
    "a<|endoftext|>b",
    "a" * 50_000,
    "=" * 999,
    "word " * 600_000,
]


def test_encoder_matches_library_on_edge_case_fragments(vocabulary, library_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=30))
def test_encoder_matches_library_on_arbitrary_unicode(vocabulary, library_ids, texts):
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_token_preempted_by_earlier_merge_is_not_emitted():
    token_bytes = [b"a", b"b", b"c", b"ab", b"bc", b"abc"]
    tiny_vocab = Vocabulary(
        token_bytes, [(0, 1, 3), (1, 2, 4), (0, 4, 5)], {}, np.full(256, LETTER)
    )
    assert bpe.Encoder(tiny_vocab)(pa.array(["abc", "bc"])).to_pylist() == [[3, 2], [4]]


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, library_ids):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "twice", "twice"], ids=[None, *range(7), 9, 9]
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    rows = collect_rows(result)
    assert len(rows) == 10 and "Exchange" not in plan_of(result)
    for row in rows:
        assert (row["ids"], row["decoded"]) == (
            library_ids(row["text"]),
            row["text"] or "",
        )
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_is_replaced(spark, vocabulary, tokenizer, library_ids):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_values(bpe.encode(invalid_df, vocabulary), "ids") == [
        library_ids("a�b")
    ]
    truncated_ids = library_ids("😀")[:1]
    ids_df = spark.createDataFrame(
        [(truncated_ids,), ([None, -1, 10**6, 0],), (None,)], "ids array<int>"
    )
    assert collect_sorted_values(bpe.decode(ids_df, vocabulary), "decoded") == [
        "",
        "!",
        tokenizer.decode(truncated_ids),
    ]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(tokenizer_dir / "word_bpe_49k.json")


def test_token_digests_match_library_on_sample_data(spark, small_dir, library_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in table_rows(small_dir, "documents"):
        ids = library_ids(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(row["text"]),
            )
        )
    result = jobs.token_digests(spark, small_dir)
    assert collect_sorted_values(result, *result.columns) == sorted(expected)
