"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import math
import os
import sys
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

DEFAULT_FILE = "byte_bpe_50k.json"

# Character classes distinguished by the byte-level pre-tokenizer regex.
OTHER, LETTER, NUMBER, BLANK = range(4)
_CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", BLANK: r"\s+"}

# Bytes that tokenizer files map to their own code point; the rest are mapped from U+0100 upwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SURROGATES = range(0xD800, 0xE000)


class Vocabulary:
    """BPE tokens, with the suffix matching and pair checks needed for per-prefix encoding.

    :meth:`step` advances an automaton whose state is the longest suffix of the input that is a
    prefix of some token. ``longest[state]`` is the longest token ending at that position, and
    ``shorter[token]`` is the next longest. :meth:`compatible` checks whether two tokens can be
    adjacent in an encoding.
    """

    def __init__(
        self,
        token_bytes: list[bytes],
        merges: list[tuple[int, int, int]],
        added_tokens: dict[bytes, int],
        char_classes: np.ndarray,
    ) -> None:
        self.spellings = token_bytes
        self.added = added_tokens
        self.kinds = char_classes
        self.lengths = np.array([len(text) for text in token_bytes], np.int32)

        # Exclude tokens from the automaton if earlier merges make them unreachable.
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {
            token: (-1, 0, 0) for token in np.flatnonzero(self.lengths == 1).tolist()
        }
        for rank, (left, right, token) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self.compatible(left, right)
            ):
                self._origins[token] = (rank, left, right)
                self._ranks[left, right] = rank

        tokens = {token_bytes[token]: token for token in self._origins} | {b"": -1}
        self._prefixes = sorted(
            {text[:end] for text in tokens for end in range(len(text) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self.longest = np.array(
            [_lookup_longest_suffix(tokens, text) for text in self._prefixes], np.int32
        )
        self.shorter = np.array(
            [_lookup_longest_suffix(tokens, text[1:]) for text in token_bytes], np.int32
        )

    def step(self, state: int, byte: int) -> int:
        """Return the automaton's next state after consuming ``byte``. The initial state is 0."""
        return _lookup_longest_suffix(
            self._states, self._prefixes[state] + bytes([byte])
        )

    def compatible(self, left: int, right: int) -> bool:
        """Check whether the concatenated bytes of two tokens encode back to the same pair.

        Undoes their merges in reverse order. The tokens are incompatible if, at any step, the parts
        at the boundary would have merged with each other first. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ValueError unless it is a plain byte-level BPE tokenizer.
    The file's truncation and padding settings are ignored.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    spec = json.loads(file.read_text("utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")

    unprintable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(unprintable)}
    vocab = spec["model"]["vocab"]
    added_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {token: text for text, token in added_tokens.items()}
    for text, token in vocab.items():
        if token not in id_to_bytes:
            id_to_bytes[token] = text.translate(byte_decoder).encode("latin-1")

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    token_bytes = [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)]
    return Vocabulary(token_bytes, merges, added_tokens, _build_char_class_table())


def _lookup_longest_suffix(table: dict[bytes, int], text: bytes) -> int:
    while text not in table:
        text = text[1:]
    return table[text]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the ``tokenizers`` regex engine, because engines disagree on newly assigned code points.
    """
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    splitters = {
        char_class: Split(Regex(pattern), "removed", invert=True)
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
    }
    for block_start in range(0, len(char_classes), len(_SURROGATES)):
        if block_start not in _SURROGATES:
            block = "".join(
                map(chr, range(block_start, block_start + len(_SURROGATES)))
            )
            for char_class, splitter in splitters.items():
                for _, (start, end) in splitter.pre_tokenize_str(block):
                    char_classes[block_start + start : block_start + end] = char_class
    return char_classes
