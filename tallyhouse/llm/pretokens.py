"""Pre-tokenization: splitting texts into the words that a tokenizer encodes independently.

Two published pre-tokenization schemes never match across a boundary where whitespace follows
non-whitespace. Texts are split at those boundaries into *chunks*, most of which are duplicates and
are pre-tokenized only once. With any other scheme, each text is a single chunk.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.texts import to_binary_array, offsets

# Byte-level vocabularies map visible bytes to their Latin-1 characters and the rest to U+0100 up.
_PRINTABLE_BYTES = [code for code in range(0x21, 0x100) if chr(code).isprintable()]
_NON_PRINTABLE_BYTES = [code for code in range(0x100) if code not in _PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(code): code for code in _PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(0x100 + index): code for index, code in enumerate(_NON_PRINTABLE_BYTES)
}

# Published pre-tokenizer patterns for vocabularies that keep and drop whitespace, respectively.
WORDS_WITH_SPACE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORDS_WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Cyrillic and punctuation that are unchanged by NFC and classified the same in all Unicode
# versions. Chunks containing only these take the regex fast path; the rest fall back to the much
# slower tokenizers library.
_PLAIN_RANGES = (
    (0x09, 0x0A),
    (0x20, 0x7E),
    (0xA1, 0x17F),
    (0x400, 0x45F),
    (0x2010, 0x2027),
)
_PLAIN = "".join(
    chr(code) for first, last in _PLAIN_RANGES for code in range(first, last + 1)
)

# This byte never occurs in UTF-8, so it distinguishes a special token from an identical word.
_SPECIAL_MARK = b"\xff"


class WordSplitter:
    """Applies the special tokens, normalizer and pre-tokenizer of a ``tokenizers`` definition."""

    def __init__(self, definition: dict):
        self._special = [token["content"] for token in definition["added_tokens"]]
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._any_special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._pattern = _known_pattern(definition)
        empty_model = {**definition["model"], "vocab": {}, "merges": []}
        self._definition = json.dumps(
            definition | {"added_tokens": [], "model": empty_model}
        )

    def split(
        self, texts: list[bytes]
    ) -> tuple[pa.LargeBinaryArray, pa.ListArray, pa.ListArray]:
        """Return the distinct words, the words of each distinct chunk, and the chunks of each text.

        The last two are lists of indices. Word indices start after those of the special tokens.
        """
        buffer = b"".join(texts)
        bounds = offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if self._pattern:
            is_boundary[_find_whitespace_boundaries(buffer)] = True
        is_boundary[bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(buffer, chunk_offsets).dictionary_encode()
        chunk_words = self._words_of(chunks.dictionary)
        special_tokens = [_SPECIAL_MARK + token.encode() for token in self._special]
        words = pa.concat_arrays(
            [pa.array(special_tokens, pa.large_binary()), chunk_words.values]
        )
        words = words.dictionary_encode()
        return (
            words.dictionary[len(special_tokens) :],
            pa.ListArray.from_arrays(
                chunk_words.offsets, words.indices[len(special_tokens) :]
            ),
            pa.ListArray.from_arrays(
                chunk_offsets.searchsorted(bounds), chunks.indices
            ),
        )

    def _words_of(self, chunks: pa.LargeBinaryArray) -> pa.ListArray:
        texts = [chunk.decode(errors="replace") for chunk in chunks.to_numpy(False)]
        word_lists = map(self._library_words, texts)
        if self._pattern:
            excluded = {token[0] for token in self._special}
            plain = "".join(
                rf"\x{{{ord(char):x}}}" for char in _PLAIN if char not in excluded
            )
            use_fallback = pc.match_substring_regex(
                pa.array(texts, pa.large_string()), f"[^{plain}]"
            )
            normalized = (
                map(str.lower, texts) if self._pattern == WORDS_WITHOUT_SPACE else texts
            )
            word_lists = list(map(self._plain_pattern.findall, normalized))
            for index in np.flatnonzero(use_fallback):
                word_lists[index] = self._library_words(texts[index])
        return pa.array(word_lists, pa.list_(pa.large_binary()))

    def _library_words(self, text: str) -> list[bytes]:
        words, normalizer = [], self._library.normalizer
        for part in self._any_special.split(text):
            if part in self._special:
                words.append(_SPECIAL_MARK + part.encode())
                continue
            normalized = normalizer.normalize_str(part) if normalizer else part
            pretokens = self._library.pre_tokenizer.pre_tokenize_str(normalized)
            words += (
                bytes(map(CHAR_TO_BYTE.get, word)) for word, _ in pretokens if word
            )
        return words

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _plain_pattern(self) -> re.Pattern:
        letters, numbers = (
            "".join(filter(test, _PLAIN)) for test in (str.isalpha, str.isnumeric)
        )
        return re.compile(
            self._pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)
        )


def _known_pattern(definition: dict) -> str | None:
    """Return the word pattern if the definition exactly matches a known scheme, otherwise None."""
    if any(re.search(r"\s", token["content"]) for token in definition["added_tokens"]):
        return None
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    steps = [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
    normalizer = {"type": "Sequence", "normalizers": steps}
    split_args = {
        "pattern": {"Regex": WORDS_WITHOUT_SPACE},
        "behavior": "Removed",
        "invert": True,
    }
    match definition["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return None if definition["normalizer"] else WORDS_WITH_SPACE
        case {
            "pretokenizers": [first, {"add_prefix_space": False, "use_regex": False}]
        }:
            if (definition["normalizer"], first) == (
                normalizer,
                {"type": "Split", **split_args},
            ):
                return WORDS_WITHOUT_SPACE
    return None


def _find_whitespace_boundaries(buffer: bytes) -> np.ndarray:
    """Return the offsets of spaces and line feeds that are guaranteed not to follow whitespace."""
    data = np.frombuffer(b"   " + buffer, np.uint8)
    positions = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n")))
    prev3 = data[positions]
    prev2 = data[positions + 1]
    prev1 = data[positions + 2]
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    may_be_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    return positions[~may_be_space]
