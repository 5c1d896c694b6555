"""Credential detection and redaction.

Three plain regex patterns match password assignments, access key IDs and long hex strings. In
addition, anything that looks like base64 or hex is decoded, and reported only if it parses as a
private key or a signed token. No shuffle is required.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.key_formats import (
    decode_base64,
    is_signed_token,
    may_start_key,
    detect_private_key,
)
from tallyhouse.llm.tables import text_columns
from tallyhouse.llm.texts import offsets, make_text_udf

Span = tuple[str, int, int]

PLACEHOLDER = "[SECRET]"
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# Maps each kind to (pattern, minimum secret length). The only capture group is the secret.
PLAIN_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Encoded data may be line-wrapped, including with escaped newlines inside a quoted string.
LINE_BREAK = r"(?:[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*)"
BASE64_RUN = re.compile(rf"[\w+/-]{{24,}}(?:{LINE_BREAK}[\w+/-]+)*={{0,2}}", re.ASCII)
HEX_RUN = re.compile(
    rf"(?:[0-9A-Fa-f]{{2}}:?){{12}}(?:{LINE_BREAK}?[0-9A-Fa-f]{{2}}:?)*"
)
BASE64_DIGITS = re.compile(r"\\[rn]|([\w+/-]+)", re.ASCII)
HEX_DIGITS = re.compile(r"([0-9A-Fa-f]+)")
PEM_ARMOR_PATTERN = re.compile(rf"-----(?:BEGIN|END) [A-Z0-9 ]+-----{LINE_BREAK}?")
JWT_PATTERN = re.compile(r"(?<![\w-])(e[wy][\w-]{10,})\.[\w-]*\.([\w-]{24,})", re.ASCII)

HEAD_DIGITS = 8

# Any text with a detectable secret matches this pattern, so other texts can skip the full scan.
PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|[\w+/:-]{24}"


def find_secrets(documents: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, each with ``kind``, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and measured in code points. Secrets are sorted by start;
    on ties, plain kinds come first, in ``PLAIN_PATTERNS`` order. Different kinds may overlap.
    Null and empty texts have no secrets, and duplicate rows are preserved.
    Long texts are not truncated, empty input returns no rows, and extra columns are ignored.

    Args:
        whole_matches: If True, an assignment's span starts at its keyword, such as "token",
            instead of at its value.
    """
    scan_udf = make_text_udf(
        partial(_scan_secrets, whole_matches=whole_matches), SPANS_SCHEMA
    )
    return documents.select("doc_id", scan_udf("text").alias("secrets"))


def redact_secrets(documents: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved, and ``n_chars`` is recomputed for redacted rows. Other rows
    are unchanged, including those with null or empty text.
    """
    redact_udf = make_text_udf(
        partial(_redact_secrets, placeholder=placeholder), "string"
    )
    updates = text_columns(documents, redact_udf("text"))
    return documents.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    )


def find_secret_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the ``(kind, start, end)`` span of each secret in ``text``."""
    masked_text = PEM_ARMOR_PATTERN.sub(lambda match: "#" * len(match[0]), text)
    spans = [
        *_find_plain_secrets(text, whole_matches),
        *_find_encoded_keys(
            masked_text, BASE64_RUN, BASE64_DIGITS, decode_base64, bits_per_digit=6
        ),
        *_find_encoded_keys(
            masked_text, HEX_RUN, HEX_DIGITS, bytes.fromhex, bits_per_digit=4
        ),
        *_find_signed_tokens(text),
    ]
    return sorted(spans, key=lambda span: span[1])


def _find_plain_secrets(text: str, whole_matches: bool) -> Iterator[Span]:
    for kind, (pattern, min_length) in PLAIN_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield kind, *match.span(0 if whole_matches else 1)


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for token in JWT_PATTERN.finditer(text):
        if is_signed_token(header=token[1], signature=token[2]):
            yield "jwt", *token.span()


def _find_encoded_keys(
    text: str,
    run_pattern: re.Pattern,
    digit_pattern: re.Pattern,
    decode: Callable,
    bits_per_digit: int,
) -> Iterator[Span]:
    """Yield the spans of private keys that start on any line of an encoded run.

    The parsed key length determines where a span ends. Each run is decoded in full at most once
    per byte alignment.
    """
    digits_per_group = math.lcm(8, bits_per_digit) // bits_per_digit
    for run in run_pattern.finditer(text):
        lines = [line for line in digit_pattern.finditer(text, *run.span()) if line[1]]
        encoded = "".join(line[1] for line in lines)
        line_offsets = offsets([len(line[1]) for line in lines])
        consumed = 0
        decode_cache = {}
        for line, start in zip(lines, line_offsets.tolist()):
            if start < consumed or not may_start_key(
                decode(encoded[start : start + HEAD_DIGITS])
            ):
                continue
            alignment = start % digits_per_group
            if alignment not in decode_cache:
                decode_cache[alignment] = memoryview(decode(encoded[alignment:]))
            if key := detect_private_key(
                decode_cache[alignment][(start - alignment) * bits_per_digit // 8 :]
            ):
                kind, n_bytes = key
                consumed = start + math.ceil(8 * n_bytes / bits_per_digit)
                last_index = line_offsets.searchsorted(consumed) - 1
                end = (
                    lines[last_index].start() + consumed - int(line_offsets[last_index])
                )
                yield kind, line.start(), run.end() if consumed == len(encoded) else end


def _prefilter_texts(texts: list[bytes]) -> Iterator[str]:
    """Decode the texts that match the prefilter and yield an empty string for each of the rest."""
    mask = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), PREFILTER_PATTERN
    ).to_pylist()
    return (
        text.decode(errors="replace") if is_candidate else ""
        for text, is_candidate in zip(texts, mask)
    )


def _scan_secrets(texts: list[bytes], whole_matches: bool) -> list[list[Span]]:
    return [
        find_secret_spans(text, whole_matches) if text else []
        for text in _prefilter_texts(texts)
    ]


def _redact_secrets(texts: list[bytes], placeholder: str) -> list[str | None]:
    """Redact each text, returning null if it has no secrets to avoid sending it back to the JVM."""
    return [
        _redact_text(text, placeholder) if text else None
        for text in _prefilter_texts(texts)
    ]


def _redact_text(text: str, placeholder: str) -> str | None:
    kept_slices, cursor = [], 0
    for _, start, end in find_secret_spans(text):
        if start >= cursor:
            kept_slices.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*kept_slices, text[cursor:]]) if kept_slices else None
