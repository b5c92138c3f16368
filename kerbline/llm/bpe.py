"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A sequence of tokens is the encoding of its bytes exactly if all neighbours in it are compatible.
So every prefix of a word has one last token: that token ending there which is compatible with the
last token of what precedes it. The encoding is read off backwards from the word's end. This takes
linear time however long a word is, and all distinct words of a portion advance together.
"""

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.texts import (
    GOLDEN_RATIO_64,
    SPACE,
    lengths_to_offsets,
    apply_text_udf,
    pack_binary,
    unpack_binary,
)
from kerbline.llm.vocabulary import BLANK, Vocabulary

# The endings that the byte-level split pattern keeps with their apostrophe.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# With fewer words than this still going, a plain loop is faster than array steps.
_SMALL_BATCH_WORDS = 48
_CACHE_BITS = 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text: Column | str = "text"
) -> DataFrame:
    """Add ``ids``: what the ``tokenizers`` library gives without adding special tokens.

    The string of a special token within a text becomes that token, as it does there. A null or
    empty text has no ids, and bytes that are not UTF-8 count as U+FFFD. Texts of any length are
    encoded whole. Every row stays, repeated or not; an earlier ``ids`` is replaced. No shuffle.
    """
    ids = apply_text_udf(Encoder(vocabulary), "array<int>", F.make_valid_utf8(text))
    return docs.withColumn("ids", ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: Column | str = "ids"
) -> DataFrame:
    """Add ``decoded``: the text that the ids spell, special tokens included.

    Null and unknown ids spell nothing, nor does a null array. Bytes that form no character become
    U+FFFD. Every row stays; an earlier ``decoded`` is replaced. No shuffle.
    """
    spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())
    nothing = len(spellings) - 1

    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            tokens = lists.flatten().fill_null(nothing).to_numpy()
            known = np.where((tokens < 0) | (tokens > nothing), nothing, tokens)
            data, token_bounds = unpack_binary(spellings.take(known))
            bounds = token_bounds[
                lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
            ]
            texts = [
                str(data[start:end], "utf-8", "replace")
                for start, end in pairwise(bounds)
            ]
            yield pa.array(texts, pa.string())

    return docs.withColumn("decoded", F.arrow_udf(spell, "string")(ids))


class Encoder:
    """Turns a portion of valid UTF-8 texts into lists of ids, within a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = unpack_binary(texts)
        word_bounds = _find_word_offsets(data, bounds, self.vocabulary)
        words = pack_binary(data, word_bounds).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        first_words = word_bounds.searchsorted(bounds)
        return pa.ListArray.from_arrays(ids.offsets.take(first_words), ids.values)

    @cached_property
    def _memos(self) -> tuple["_Memo", "_Memo"]:
        return _Memo(self.vocabulary.step), _Memo(self.vocabulary.compatible)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, bounds = unpack_binary(words)
        last = self._last_tokens(data, bounds)
        for spelling, token in self.vocabulary.added.items():
            if (word := words.index(spelling).as_py()) >= 0:
                last[bounds[word + 1] - 1] = token

        ends_token = np.zeros(len(data), bool)
        starts, places = bounds[:-1], bounds[1:] - 1
        while len(places):
            ends_token[places] = True
            places = places - self.vocabulary.lengths[last[places]]
            going = places >= starts
            starts, places = starts[going], places[going]
        ends = np.flatnonzero(ends_token)
        return pa.ListArray.from_arrays(
            ends.searchsorted(bounds).astype(np.int32), last[ends]
        )

    def _last_tokens(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each byte, the last token of its word's prefix that ends with it."""
        vocabulary, (step, compatible) = self.vocabulary, self._memos
        last = np.zeros(len(data), np.int32)
        starts, ends = bounds[:-1], bounds[1:]
        states, depth = np.zeros(len(starts), np.int32), 0
        while len(starts) >= _SMALL_BATCH_WORDS:
            places = starts + depth
            states = step(states, data[places])
            tokens = last[places] = vocabulary.longest[states]
            undecided = np.flatnonzero(vocabulary.lengths[tokens] <= depth)
            places = places[undecided]
            tokens = tokens[undecided]
            while len(places):
                fits = compatible(last[places - vocabulary.lengths[tokens]], tokens)
                undecided = np.flatnonzero(fits == 0)
                places = places[undecided]
                tokens = last[places] = vocabulary.shorter[tokens[undecided]]
            depth += 1
            going = np.flatnonzero(starts + depth < ends)
            starts = starts[going]
            ends = ends[going]
            states = states[going]
        for start, end in zip(starts, ends):
            last[start:end] = self._last_tokens_of(data[start:end].tobytes())
        return last

    def _last_tokens_of(self, word: bytes) -> list[int]:
        vocabulary, state, last = self.vocabulary, 0, []
        for byte in word:
            state = vocabulary.step(state, byte)
            token = vocabulary.longest.item(state)
            while (length := vocabulary.lengths.item(token)) <= len(last):
                if vocabulary.compatible(last[-length], token):
                    break
                token = vocabulary.shorter.item(token)
            last.append(token)
        return last


class _Memo:
    """A function of two numbers over whole arrays, which keeps its answers in a fixed table."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self.function = function
        self.keys = np.full(2**_CACHE_BITS, -1, np.int64)
        self.answers = np.zeros(2**_CACHE_BITS, np.int32)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts.astype(np.int64) << 32 | seconds
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        answers = self.answers[slots]
        missed = np.flatnonzero(self.keys[slots] != keys)
        if len(missed):
            new, again = np.unique(keys[missed], return_inverse=True)
            computed = [self.function(*divmod(key, 2**32)) for key in new.tolist()]
            answers[missed] = np.array(computed)[again]
            self.keys[slots[missed]], self.answers[slots[missed]] = (
                keys[missed],
                answers[missed],
            )
        return answers


def _find_word_offsets(
    data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Where the byte-level split pattern cuts the texts.

    A word is an added token, a contraction, or a run of one kind of character. The last blank
    before a word leaves its run, and joins that word if it is a space.
    """
    added = list(_find_added_tokens(data, bounds, vocabulary))
    fixed = np.zeros(len(data) + 1, bool)
    fixed[bounds] = fixed[np.array(added, np.int64)] = True

    kinds = vocabulary.kinds[:256].take(data)
    wide = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(str(data[wide], "utf-8").encode("utf-32-le"), "<u4")
    kinds[wide] = vocabulary.kinds[code_points][np.cumsum(data[wide] >= 0xC0) - 1]

    cuts, blank = fixed.copy(), kinds == BLANK
    cuts[1:-1] |= (kinds[1:] != kinds[:-1]) & (data[:-1] != SPACE)
    cuts[:-2] |= blank[:-1] & ~blank[1:] & ~fixed[1:-1]
    inside_character = wide[data[wide] < 0xC0]
    while len(misplaced := inside_character[cuts[inside_character]]):
        cuts[misplaced], cuts[misplaced - 1] = False, True

    apostrophes = np.flatnonzero(cuts[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        found = apostrophes
        for ahead in range(1, len(contraction)):
            found = found[~fixed[found + ahead]]
            found = found[data[found + ahead] == contraction[ahead]]
        cuts[found + 1], cuts[found + len(contraction)] = False, True

    for start, end in added:
        cuts[start + 1 : end] = False
    return np.flatnonzero(cuts)


def _find_added_tokens(
    data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[int, int]]:
    if vocabulary.added:
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        for start, end in pairwise(bounds.tolist()):
            yield from (
                match.span() for match in pattern.finditer(data.data, start, end)
            )
