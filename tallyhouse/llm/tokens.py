"""Tokenization with a per-task cache that avoids re-encoding repeated words."""

import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.texts import to_binary_array, from_binary_array, offsets

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 128

# Possible leading bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Encodes texts according to a ``tokenizers`` file, without adding special tokens.

    A byte-level tokenizer always starts a new token at the last space or newline before a word, and
    at a period or comma after a letter. Texts are therefore split at those boundaries and assembled
    from cached per-word ids, which gives the same result in a fraction of the time. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_words = _encodes_words_independently(config)
        if self._by_words:
            self._starts_word = _build_word_start_mask(config)
            self._token_bytes = _token_bytes(config)
            self._forget()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each valid UTF-8 text as packed ``ID_TYPE`` values."""
        if not self._by_words:
            return [np.array(self._ids(text), ID_TYPE).tobytes() for text in texts]
        joined = b"".join(texts)
        bounds = offsets([len(text) for text in texts])
        is_boundary = self._word_starts(joined, bounds)
        is_boundary[_find_word_end_offsets(joined)] = True
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = from_binary_array(
            self._look_up(to_binary_array(joined, word_offsets))
        )
        return [
            ids[start:end]
            for start, end in pairwise(id_offsets[word_offsets.searchsorted(bounds)])
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to no tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _word_starts(self, joined: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and newlines that directly precede a word in the same text.

        The mask has one entry per byte, plus one for the end offset.
        """
        data = np.frombuffer(joined, np.uint8)
        separator_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[separator_offsets] = self._starts_word[
            data[separator_offsets + 1]
        ]
        is_word_start[bounds - 1] = False
        return is_word_start

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[num_cached:])]
        )
        return self._word_ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        joined, bounds = from_binary_array(words)
        is_batch_start = ~self._word_starts(joined, bounds)[bounds]
        is_batch_start[::WORDS_PER_CALL] = True
        id_batches = (
            self._ids(joined[start:end])
            for start, end in pairwise(bounds[is_batch_start])
        )
        ids = np.fromiter(chain.from_iterable(id_batches), ID_TYPE)
        id_bounds = offsets(self._token_bytes[ids]).searchsorted(bounds)
        return to_binary_array(ids.tobytes(), id_bounds * ID_TYPE.itemsize)


def _encodes_words_independently(config: dict) -> bool:
    """Check whether words are encoded independently, into tokens that cover exactly their bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            token["rstrip"] or set(" \n.,") & set(token["content"])
            for token in added_tokens
        )
    )


def _find_word_end_offsets(joined: bytes) -> np.ndarray:
    data = np.frombuffer(joined, np.uint8)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Build a mask of byte values that can only start a word, not whitespace or an added token."""
    mask = np.ones(256, bool)
    mask[list(WHITESPACE_LEAD_BYTES)] = False
    mask[[token["content"].encode()[0] for token in config["added_tokens"]]] = False
    return mask


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token's text, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )
