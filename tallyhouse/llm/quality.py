"""Document quality scoring with boosted trees over text statistics.

The trees are fitted on a bounded sample of labeled documents. Scoring needs no shuffle: each task
computes features for its documents and evaluates the trees with array operations.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import Boosting, Forest
from tallyhouse.llm.texts import split_words, make_text_udf

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY_SCORE = 0.5
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Fit a model that predicts ``labels.quality`` (1 is good) from text, joining on ``doc_id``.

    Null ids and labels are ignored. Multiple labels for one id are averaged, and documents are
    deduplicated. With no training data, the model scores every text 0.5.

    Args:
        max_rows: maximum number of labeled documents to train on, sampled by id hash. Bounds both
            the broadcast table and the data collected to the driver.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sample = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labeled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    stats_udf = make_text_udf(_statistics_lists, "array<double>")
    featurized = labeled.select(
        "doc_id", "label", stats_udf("text").alias("statistics")
    ).distinct()
    training = featurized.orderBy("doc_id", "statistics").limit(max_rows).toArrow()
    features = np.array(training["statistics"].to_numpy().tolist())
    return boosting.fit(features, training["label"].to_numpy())


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, based only on the full, untruncated text.

    Null is scored as an empty string, and identical texts get identical scores.
    """

    def score_quality(texts: list[bytes]) -> np.ndarray:
        return model.probabilities(_statistics_matrix(texts))

    return make_text_udf(score_quality, "double")(text)


def drop_low_quality(
    documents: DataFrame, model: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns and duplicates.

    Ids (even null or duplicate ones) and other columns have no effect. Empty input returns no rows.
    """
    return documents.filter(quality_score(model) >= min_score)


def text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute each text's model features, keyed by name. None uses language-specific word lists."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _statistics_matrix(texts: Sequence[bytes]) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _statistics_lists(texts: list[bytes]) -> pa.Array:
    return pa.array(list(_statistics_matrix(texts)))


def _byte_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = counts.sum(axis=1)
    frequencies = _safe_ratio(counts, sizes[:, None])
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        **{
            name: _safe_ratio(counts[:, list(byte_values)].sum(axis=1), sizes)
            for name, byte_values in BYTE_CLASSES.items()
        },
        "bytes": sizes,
        "entropy": -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(
            axis=1
        ),
        "compressed": _safe_ratio(
            np.array([len(compress(text)) for text in texts]), sizes
        ),
    }


def _word_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    text_word_keys = (
        text_ids << 32 | words.values.dictionary_encode().indices.to_numpy()
    )
    distinct_keys, counts = np.unique(text_word_keys, return_counts=True)
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, distinct_keys >> 32, counts)

    def mean_per_word(ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return _safe_ratio(np.bincount(ids, weights, len(texts)), words.counts)

    return {
        "words": words.counts,
        "word_length": mean_per_word(text_ids, words.lengths),
        "short_words": mean_per_word(text_ids[words.lengths <= SHORT_WORD_BYTES]),
        "long_words": mean_per_word(text_ids[words.lengths >= LONG_WORD_BYTES]),
        "distinct_words": mean_per_word(distinct_keys >> 32),
        "doubled_words": mean_per_word(
            text_ids[1:][text_word_keys[1:] == text_word_keys[:-1]]
        ),
        "commonest_word": _safe_ratio(max_counts, words.counts),
    }


def _line_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    def count_lines(text: bytes) -> tuple[int, int, int, int]:
        lines = [line for line in text.splitlines() if line]
        n_punctuated = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
        return len(lines), len(text), len(set(lines)), n_punctuated

    n_lines, sizes, n_distinct, n_punctuated = np.array(
        [count_lines(text) for text in texts]
    ).T
    return {
        "line_length": _safe_ratio(sizes, n_lines),
        "distinct_lines": _safe_ratio(n_distinct, n_lines),
        "finished_lines": _safe_ratio(n_punctuated, n_lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
