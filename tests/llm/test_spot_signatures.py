"""Tests for spot signature fingerprints against a pure-Python reference implementation."""

import re

import pytest
import xxhash

from kerbline.llm import spot_signatures
from kerbline.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSignatures,
    compute_fingerprint,
    jaccard_similarity,
)
from tests.llm.support import (
    documents,
    make_near_duplicate_texts,
    compute_degrees_and_components,
    generate_text,
)
from tests.support import collect_rows, collect_sorted_values


def signatures(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    stopwords = {word.encode() for word in COMMON_WORDS}
    signature_set = set()
    last_anchor = 0
    for position, word in enumerate(words):
        last_anchor = position if word in stopwords else last_anchor
        is_fallback_anchor = (
            position - last_anchor > 8 and xxhash.xxh3_64_intdigest(word) % 4 == 0
        )
        if position == last_anchor or is_fallback_anchor:
            signature_set.add(
                (
                    word,
                    *[
                        token
                        for token in words[position + 1 :]
                        if token not in stopwords
                    ][:3],
                )
            )
    return signature_set


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def compute_similarities(spark, pairs, threshold=0.0, rule=None):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    similarity = jaccard_similarity(
        compute_fingerprint("a", rule), compute_fingerprint("b", rule), threshold
    )
    return [
        row["alike"] for row in collect_rows(pairs_df.select(similarity.alias("alike")))
    ]


@pytest.mark.parametrize("floor", [0.0, 0.6])
def test_similarity_matches_exact_jaccard_of_signatures(spark, floor):
    without_stopwords = " ".join(f"слово{n}" for n in range(99))
    texts = [
        None,
        "",
        "...",
        "the",
        *sorted(make_near_duplicate_texts()),
        without_stopwords,
    ]
    pairs = [*zip(texts, texts[1:]), (without_stopwords, without_stopwords[:600])]
    exact_scores = [jaccard(signatures(a), signatures(b)) for a, b in pairs]
    assert compute_similarities(spark, pairs, floor) == [
        score * (score >= floor) for score in exact_scores
    ]
    assert exact_scores[-1] > 0.5


def test_fingerprint_ignores_navigation_menu_between_paragraphs(spark):
    first = "The quick brown fox jumps."
    second = "A lazy old dog sleeps."
    with_menu = f"{first}\nHome | News | Login\n{second.upper()}"
    assert compute_similarities(spark, [(f"{first} {second}", with_menu)]) == [1.0]


def test_chain_uses_every_nth_content_word(spark):
    pairs = [
        ("an x one y two", "an p one q two"),
        ("an x one y two", "an x one y three"),
    ]
    assert compute_similarities(
        spark, pairs, rule=SpotSignatures(["an"], chain=2, distance=2)
    ) == [1.0, 0.0]


def test_fingerprint_handles_edge_cases_and_does_not_truncate_long_text(spark):
    long_text = f"{generate_text(0, 500_000)} some more words"
    texts = [None, "", "twice", "twice", long_text, f"{long_text} the very last words"]
    fingerprinted_df = documents(spark, texts).withColumn(
        "digits", compute_fingerprint("text")
    )
    fingerprints = [
        value
        for _, value in collect_sorted_values(fingerprinted_df, "doc_id", "digits")
    ]
    assert (
        fingerprints[0] == fingerprints[1] == ""
        and fingerprints[2] == fingerprints[3] != ""
    )
    assert len(fingerprints[5]) > len(fingerprints[4])


def test_finds_near_duplicates_across_length_partitions_and_shards(spark):
    texts = [None, "", "", *make_near_duplicate_texts()]
    signature_sets = list(map(signatures, texts))
    expected = compute_degrees_and_components(
        len(signature_sets),
        lambda a, b: signature_sets[a]
        and jaccard(signature_sets[a], signature_sets[b]) >= 0.75,
    )
    result = spot_signatures.find_near_duplicates(
        documents(spark, texts), pool_bytes=9000, shard_tokens=300
    )
    actual = collect_sorted_values(
        result, "doc_id", "n_signatures", "n_links", "component_id"
    )
    assert actual == [
        (n, len(signature_sets[n]), *expected[n]) for n in range(len(signature_sets))
    ]
    assert spot_signatures.find_near_duplicates(documents(spark, [])).collect() == []
