"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A *signature* is a stopword, the *anchor*, plus a chain of the content words that follow it.
Stopwords are frequent in prose but rare in menus and link lists, so signatures capture a page's
main content. A fingerprint is a set of signatures, and sets are compared by Jaccard similarity.

Unsupported languages and non-linguistic text would otherwise have no signatures, so a text's first
word is also an anchor, as is one word in four (sampled by hash) far from the previous stopword.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.inverted_lists import InvertedIndex, Query
from kerbline.llm.set_join import SHARD_TOKENS, link_similar_sets
from kerbline.llm.texts import (
    POOL_BYTES,
    deduplicate_hashes,
    combine_hashes,
    build_normalization_table,
    hash_words,
    apply_text_udf,
    concat_ranges,
    text_or_empty,
)

# Articles, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
COMMON_WORDS = (
    "the a an of and to in is that for it was with on by as be this are at from have has "
    "der die das und den von zu sich mit auf des für ist nicht im dem ein eine "
    "de la le et les en un du une que est pour par dans qui sur au pas "
    "el y los las se del por con no una su para es al"
).split()
JACCARD_THRESHOLD = 0.75

_NORMALIZATION_TABLE = build_normalization_table(lambda char: not char.isalnum())
_QUIET_WORDS = 8
# Sixteen hex digits and a space.
_SIGNATURE_CHARS = 17


class SpotSignatures:
    """Extracts signatures: an anchor plus a ``chain`` of every ``distance``-th content word after it.

    Words are runs of ASCII alphanumerics and non-ASCII characters. Only A-Z is lowercased.
    """

    def __init__(
        self, anchors: Iterable[str] = COMMON_WORDS, chain: int = 3, distance: int = 1
    ) -> None:
        self.anchors = hash_words(pa.array([" ".join(anchors)]), _NORMALIZATION_TABLE)[
            0
        ]
        self.chain, self.distance = chain, distance

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct signature hashes, and the per-text offsets."""
        words, offsets = hash_words(texts, _NORMALIZATION_TABLE)
        positions = np.arange(len(words))
        is_stopword = np.isin(words, self.anchors)
        is_anchor = is_stopword.copy()
        is_anchor[offsets[offsets < len(words)]] = True
        anchor_gap = positions - np.maximum.accumulate(positions * is_anchor)
        anchor_positions = np.flatnonzero(
            is_anchor | (anchor_gap > _QUIET_WORDS) & (words & 3 == 0)
        )

        anchor_offsets = anchor_positions.searchsorted(offsets)
        text_ends = np.repeat(offsets[1:], np.diff(anchor_offsets))
        content_positions = np.append(positions[~is_stopword], len(words))
        content_counts = np.cumsum(~is_stopword)[anchor_positions]
        signatures = words[anchor_positions]
        for step in range(1, self.chain + 1):
            idx = content_positions.take(
                content_counts + step * self.distance - 1, mode="clip"
            )
            signatures = combine_hashes(
                signatures, words.take(idx, mode="clip") * (idx < text_ends)
            )
        return deduplicate_hashes(signatures, anchor_offsets)


def compute_fingerprint(
    text: Column | str, extractor: SpotSignatures | None = None
) -> Column:
    """Return the full text's sorted signatures as space-separated hex values, without a shuffle.

    Identical texts have identical fingerprints. The result is empty if the text is null or has no
    words.
    """
    extractor = extractor or SpotSignatures()

    def encode_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, offsets = extractor(texts)
        big_endian = hashes.astype(">u8")
        buffers = (
            big_endian[start:end].tobytes() for start, end in pairwise(offsets.tolist())
        )
        return pa.array(
            [data.hex(" ", big_endian.itemsize) for data in buffers], pa.string()
        )

    return apply_text_udf(encode_fingerprints, "string", text)


def jaccard_similarity(
    left: Column | str, right: Column | str, cutoff: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``cutoff``.

    A length filter skips pairs that cannot reach ``cutoff``. Null is treated as empty, and two
    empty fingerprints score 1 like any other identical pair.
    """
    left, right = text_or_empty(left), text_or_empty(right)
    sizes = [
        F.ceil(F.octet_length(column) / _SIGNATURE_CHARS) for column in (left, right)
    ]
    overlap = F.size(F.array_intersect(F.split(left, " "), F.split(right, " ")))
    similarity = overlap / (sum(sizes) - overlap)
    return (
        F.when(left == right, 1.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < cutoff, 0.0)
        .otherwise(
            F.when(similarity >= cutoff, similarity).otherwise(0.0)
            if cutoff
            else similarity
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    extractor: SpotSignatures | None = None,
    pool_bytes: int = POOL_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Link all documents whose fingerprints have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_signatures``, ``n_links`` and ``component_id`` for each row. Signature
    sets are partitioned by size, and only those in the same or adjacent partitions are compared.

    Texts that are null or have no words are never linked. Duplicate rows are kept and linked as
    copies. A null ``doc_id`` is linked but never used as a component id. Other columns are ignored.
    """
    extractor = extractor or SpotSignatures()
    linked = link_similar_sets(
        docs, extractor, _pruned_search, threshold, pool_bytes, shard_tokens
    )
    return linked.withColumnRenamed("size", "n_signatures")


def _pruned_search(index: InvertedIndex, query: Query) -> np.ndarray:
    """Scan posting lists, rarest first, until no unseen document could match (prefix filtering)."""
    prefix_len = len(query.lists) - query.least_overlap + 1
    candidates = index.members[
        concat_ranges(
            query.starts[:prefix_len], (query.ends - query.starts)[:prefix_len]
        )
    ]
    return index.verified(query, *np.unique(candidates, return_counts=True), prefix_len)
