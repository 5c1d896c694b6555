"""Byte-pair encoding (BPE) of texts and decoding of token ids.

Ids and decoded texts exactly match the ``tokenizers`` library, which is used here only to normalize
and pre-tokenize text with uncommon characters. All tokens come from :mod:`tallyhouse.llm.merges`.
Each task encodes the distinct words in a block of texts and reassembles the texts from the results,
so no shuffle is needed.
"""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.pretokens import CHAR_TO_BYTE, WordSplitter
from tallyhouse.llm.texts import (
    from_binary_array,
    limit_arrow_batches,
    offsets,
    make_text_udf,
)

WORD_VOCABULARY = "word_bpe_49k.json"
BLOCK_BYTES = 8 << 20

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` without truncation or padding.

    Special tokens are not added, but any that appear in a text map to their own ids. Null and empty
    texts have no ids, and duplicate rows are preserved. Tied merges are applied leftmost first.
    Long texts are read in full, an empty input returns no rows, and extra columns are ignored.

    Args:
        tokenizer_file: a byte-level BPE config in ``tokenizers`` format. Defaults to
            ``WORD_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. Only needed on the driver.

    Raises:
        ValueError: if the config uses an unsupported option that would change the ids.
    """
    encoder = TextEncoder(read_definition(tokenizer_file))
    encode_udf = make_text_udf(encoder.encode, "array<int>", BLOCK_BYTES)
    return documents.select("doc_id", encode_udf("text").alias("ids"))


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``ids`` and ``text``, including special tokens.

    A byte-level decoder restores the encoded text, with U+FFFD for a truncated character. If the
    config has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a
    null array decodes to an empty string.
    """
    decode_table, separator = _build_decode_table(read_definition(tokenizer_file))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten()
            counts = batch["ids"].value_lengths().fill_null(0)
            in_range = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(decode_table))
            )
            tokens = decode_table.take(pc.if_else(in_range, ids, None))
            bounds = offsets(tokens.is_valid().to_numpy(False))[
                offsets(counts.to_numpy())
            ]
            token_lists = pa.LargeListArray.from_arrays(bounds, tokens.drop_null())
            yield batch.append_column("text", pc.binary_join(token_lists, separator))

    limit_arrow_batches()
    df = encoded.select("doc_id", "ids")
    texts = df.mapInArrow(
        decode_batches, df.withColumn("text", F.lit(None).cast("binary")).schema
    )
    return texts.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def read_definition(tokenizer_file: str | None = None) -> dict:
    """Load a tokenizer config and validate that this module fully supports it."""
    path = Path(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    )
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [
        *filter(model.get, UNSUPPORTED_MODEL_OPTIONS),
        *(
            opt
            for opt in UNSUPPORTED_TOKEN_OPTIONS
            if any(token[opt] for token in added_tokens)
        ),
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"{path.name} is no plain BPE: it uses {unsupported or model['type']}"
        )
    if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError(f"{path.name} does not spell its words in bytes")
    return config


class TextEncoder:
    """Byte-level BPE encoder that converts texts to token ids."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = config["model"]["vocab"]
        byte_chars = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_letters, self._last_letters = (
            np.array([vocab[char + suffix] for char in byte_chars])
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        base_ids = np.union1d(self._inner_letters, self._last_letters).tolist()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)
        self._merges = MergeTable(base_ids, merges)
        self._splitter = WordSplitter(config)
        added_ids = [[token["id"]] for token in config["added_tokens"]]
        self._special_ids = pa.array(added_ids, pa.list_(pa.int32()))

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        words, chunk_words, text_chunks = self._splitter.split(texts)
        data, bounds = from_binary_array(words)
        word_bytes = np.frombuffer(data, np.uint8)
        base_ids = self._inner_letters[word_bytes]
        base_ids[bounds[1:] - 1] = self._last_letters[word_bytes[bounds[1:] - 1]]
        word_ids = pa.concat_arrays(
            [self._special_ids, self._merges.encode(base_ids, bounds)]
        )
        return _concat_parts(text_chunks, _concat_parts(chunk_words, word_ids))


def _concat_parts(indices: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """Concatenate the ``parts`` selected by each list of indices."""
    selected = parts.take(indices.values)
    return pa.ListArray.from_arrays(
        selected.offsets.take(indices.offsets), selected.values
    )


def _build_decode_table(config: dict) -> tuple[pa.BinaryArray, bytes]:
    """Return the id-to-bytes lookup table and the separator used to join tokens."""
    decoder_type = (config["decoder"] or {}).get("type")
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"cannot decode like {decoder_type}")
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}

    def token_to_bytes(token: str) -> bytes:
        is_byte_level = decoder_type and CHAR_TO_BYTE.keys() >= set(token)
        return bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()

    table = [
        token_to_bytes(tokens[i]) if i in tokens else None
        for i in range(max(tokens) + 1)
    ]
    return pa.array(table, pa.binary()), b"" if decoder_type else b" "
