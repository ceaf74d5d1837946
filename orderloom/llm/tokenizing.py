"""Batch text encoding with the ``tokenizers`` library, tokenizing each distinct word once.

A byte-level BPE tokenizer never merges across word boundaries, so texts are split there and each segment's
token ids are cached for the lifetime of the worker. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderloom.llm.arrays import binary_array, flatten_binary_array

MAX_REMEMBERED = 500_000

_MAX_CACHED_LENGTH = 32
_SPACES = " \n\t\r"
# Punctuation that often follows a word, excluding characters commonly used in special tokens.
_PUNCTUATION = '.,;:!?)"$%&*#'
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class TextEncoder:
    """Caching tokenizer built from a JSON definition string. It never truncates, pads or adds special tokens."""

    def __init__(self, definition: str, special_strings_as_text: bool = False):
        self._definition = definition
        self._special_strings_as_text = special_strings_as_text
        self._keeps_words_apart = _keeps_words_apart(json.loads(definition))
        self._byte_alphabet = _byte_alphabet()
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_strings_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token ids and the offsets that delimit each text."""
        data, bounds = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = True
        if self._keeps_words_apart:
            is_boundary[2:-1] |= _find_word_boundaries(data)
        segment_bounds = np.flatnonzero(is_boundary)
        segments = binary_array(data, segment_bounds).dictionary_encode()
        get_cached = self._remembered.get
        encoded = [
            get_cached(segment) or self._learn(segment)
            for segment in segments.dictionary.to_numpy(False)
        ]
        ids, id_bounds = flatten_binary_array(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return (
            ids.view(np.uint32),
            id_bounds[np.searchsorted(segment_bounds, bounds)] // 4,
        )

    def _learn(self, segment: bytes) -> bytes:
        ids = array("I", self._tokenize(segment)).tobytes()
        if len(segment) <= _MAX_CACHED_LENGTH:
            if len(self._remembered) >= MAX_REMEMBERED:
                # Evict the newer half: common words tend to be cached first, so later entries are rarer.
                for _ in range(MAX_REMEMBERED // 2):
                    self._remembered.popitem()
            self._remembered[segment] = ids
        return ids

    def _tokenize(self, segment: bytes) -> list[int]:
        text = segment.decode(errors="replace")
        if self._keeps_words_apart and _LATIN_WORD.fullmatch(text):
            # Skip pre-tokenization for a single word, as it takes twice as long as the BPE merges.
            byte_level_text = segment.decode("latin-1").translate(self._byte_alphabet)
            return [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _byte_alphabet() -> str:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return "".join(
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    )


def _keeps_words_apart(definition: dict) -> bool:
    """Return whether text can be split at ``_find_word_boundaries`` without changing its token ids."""

    def is_safe_for_splitting(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            depends_on_context
            or token["content"].isalpha()
            or set(token["content"]) & set(_SPACES + _PUNCTUATION)
        )

    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(map(is_safe_for_splitting, definition.get("added_tokens", [])))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` of the positions where byte-level pre-tokenization always starts a new token.

    These are punctuation after a Latin word, whitespace after either, and the byte after an isolated newline.
    """
    is_word = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_word[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] & 0xC0 == 0x80) & (data[1:] & 0xDF != 0x97)
    )
    is_visible = is_word | ((data > ord(" ")) & (data < 0x7F))
    is_space, is_punctuation = (
        _character_mask(data[2:], characters) for characters in (_SPACES, _PUNCTUATION)
    )
    is_line_start = (
        is_visible[:-2]
        & (data[1:-1] == ord("\n"))
        & (is_visible[2:] | (data[2:] == 0xC3))
    )
    return (
        (is_word[1:-1] & is_punctuation) | (is_visible[1:-1] & is_space) | is_line_start
    )


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(code) in characters for code in range(256))),
        bool,
    )
