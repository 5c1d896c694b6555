"""Helpers for generating synthetic corpora and checking results against reference SQL."""

import hashlib
import os
import random
import re
import string
from collections import Counter
from itertools import groupby
from operator import eq, itemgetter

import duckdb

from tests.support import sort_records, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
TABLES = ("documents", "benchmark", "labels", "conversations")

# Column names that operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    *"row key found matches n_words score label kept component_id n_shingles group_rows".split(),
    *"number surrogates spans secrets notices start length ids first_id copies data".split(),
    *"section size position quality".split(),
    "a.b",
    "two words",
)


def words(seed, count):
    """Generate random words that are unique with high probability."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(seed, count))


def with_clashing_columns(frame):
    return frame.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CLASHING_NAMES)
    )


def assert_preserves_extra_columns(operator, documents):
    """Assert that extra columns pass through unchanged and do not affect the other output."""
    wide_df = with_clashing_columns(documents)
    result = operator(wide_df)
    assert result.dtypes == wide_df.dtypes
    extra_values = tuple(f"own {name}" for name in CLASHING_NAMES)
    assert collect_rows(result) == [
        row + extra_values for row in collect_rows(operator(documents))
    ]


def assert_ignores_other_columns(operator, documents):
    assert collect_rows(operator(with_clashing_columns(documents))) == collect_rows(
        operator(documents)
    )


def assert_matches_corpus_sql(result, query, corpus_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(query)
    assert result.columns == expected.columns
    assert collect_rows(result) == sort_records(expected.fetchall())


def find_runs_brute_force(words, min_words=6, min_repeats=4):
    """Return each periodic run's start, length and smallest period, sorted by start and period."""
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(map(eq, words, words[lag:])):
            group_size = len(list(group))
            if is_equal and group_size + lag >= max(min_words, min_repeats * lag):
                periods.setdefault((start, group_size + lag), lag)
            start += group_size
    return sorted(
        ((*run, period) for run, period in periods.items()), key=itemgetter(0, 2)
    )


def remove_repeated_runs(words, runs):
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in removed_indices]


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_repeats_brute_force(texts, length, keep_first):
    encoded_docs = [text.encode() for text in texts]
    window_counts = Counter(
        doc[i : i + length]
        for doc in encoded_docs
        for i in range(len(doc) - length + 1)
    )
    seen, expected = set(), []
    for doc_id, doc in enumerate(encoded_docs):
        removal_mask = bytearray(len(doc))
        for i in range(len(doc) - length + 1):
            window = doc[i : i + length]
            if window in seen if keep_first else window_counts[window] > 1:
                removal_mask[i : i + length] = b"x" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_removed in zip(doc, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(doc),
                [m.span() for m in re.finditer(b"x+", removal_mask)],
                deduplicated,
            )
        )
    return expected
