"""Detect and collapse periodic runs: consecutive repeats of a word or passage.

Every word in a run occurs at least as many times as the period repeats. A word that is less
frequent within a segment cannot belong to a run, so the segment is split there, which can make
other words infrequent in turn. This prunes most ordinary text, and the remainder is scanned lag by
lag. Documents are processed within their partition, so no shuffle is needed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import text_columns
from tallyhouse.llm.texts import (
    Words,
    mix_hashes,
    offsets,
    concat_ranges,
    split_words,
    build_struct_list_array,
    make_text_udf,
)

# For a text like "1 2 3 4 2 3 4 5 3 4 5 6", each pass prunes only a few words. Segments that have
# not converged after this many passes go straight to the lag scan, which finds the same runs.
SPLITTING_PASSES = 64
HASH_BASE = 0xD6E8FEB86659FD93

FINDINGS_SCHEMA = """n_words bigint, n_dropped bigint, collapsed binary,
    runs array<struct<start: bigint, length: bigint, period: bigint>>"""


@dataclass(frozen=True)
class RunRule:
    """Thresholds for detecting a run.

    Attributes:
        min_words: minimum run length in words.
        min_repeats: minimum number of repeats of the period; must be at least 3.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")

    def shortest(self, period: np.ndarray | int) -> np.ndarray:
        """Return the minimum length of a run with this period."""
        return np.maximum(self.min_words, self.min_repeats * period)


def find_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the collapsed ``text`` per row.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and has a
    ``start`` (0-based word index), a ``length`` and its smallest ``period``. All runs, including
    overlapping and nested ones, are listed in order of start and then period.

    A word is dropped, along with its preceding whitespace, if it falls in any run after that run's
    first period. Everything else is preserved. Null and empty texts have no runs and are returned
    unchanged, and duplicate rows each produce an output row.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    findings = documents.select("doc_id", "text", _findings_column(rule).alias("found"))
    text = _collapsed_text(F.col("found")).alias("text")
    return findings.select(
        "doc_id", "found.n_words", "found.runs", "found.n_dropped", text
    )


def collapse_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse ``text`` as in ``find_runs`` and update ``n_chars``; keep all rows and columns."""
    return documents.withColumns(
        text_columns(documents, _collapsed_text(_findings_column(rule)))
    )


def _findings_column(rule: RunRule) -> Column:
    def detect_runs(texts: list[bytes]) -> pa.StructArray:
        words = split_words(texts, keep_case=True)
        symbols = words.values.dictionary_encode().indices.to_numpy()
        starts, lengths, periods = runs_in(symbols, words.bounds, rule)
        dropped = _covered_positions(starts + periods, starts + lengths, len(symbols))
        n_dropped = np.diff(dropped.searchsorted(words.bounds))
        run_offsets = starts.searchsorted(words.bounds)
        starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
        fields = {
            "n_words": words.counts,
            "n_dropped": n_dropped,
            "collapsed": _remove_words(texts, words, dropped, n_dropped > 0),
            "runs": build_struct_list_array(
                run_offsets, start=starts, length=lengths, period=periods
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return make_text_udf(detect_runs, FINDINGS_SCHEMA)("text")


def _collapsed_text(findings: Column) -> Column:
    """Return the collapsed text or else the original, as the UDF returns only changed texts."""
    return F.coalesce(findings.collapsed.cast("string"), "text")


def runs_in(symbols: np.ndarray, bounds: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return run starts, lengths and periods, in order, for the texts delimited by ``bounds``."""
    segment_starts, sizes = find_candidate_segments(symbols, bounds, rule)
    indices = concat_ranges(segment_starts, sizes)
    scan = _LagScan(symbols[indices], offsets(sizes), rule)
    runs, lag = np.empty((3, 0), np.int64), 1
    while rule.shortest(lag) <= sizes.max(initial=0):
        runs = np.hstack([runs, scan.runs(lag, 2 * lag, known=runs)])
        runs = runs[:, np.lexsort(runs[::-1])]
        lag = 2 * lag
    # Deduplicate spans found at several lags, keeping the smallest lag.
    starts, lengths, periods = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return np.stack([indices[starts], lengths, periods])[
        :, np.lexsort((periods, indices[starts]))
    ]


def find_candidate_segments(
    symbols: np.ndarray, bounds: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Split at infrequent words; return starts and lengths of segments long enough for a run."""
    segment_starts = bounds[:-1]
    sizes = np.diff(bounds)
    converged = []
    for _ in range(SPLITTING_PASSES):
        if not len(sizes):
            break
        indices = concat_ranges(segment_starts, sizes)
        segment = np.repeat(np.arange(len(sizes)), sizes)
        pairs = pa.array(segment * len(symbols) + symbols[indices]).dictionary_encode()
        pair_id = pairs.indices.to_numpy()
        starts, lengths = _find_flag_runs(
            np.bincount(pair_id)[pair_id] >= rule.min_repeats, segment
        )
        parts = np.stack([indices[starts], lengths])
        is_unsplit = lengths == sizes[segment[starts]]
        is_long_enough = lengths >= rule.shortest(1)
        converged.append(parts[:, is_long_enough & is_unsplit])
        segment_starts, sizes = parts[:, is_long_enough & ~is_unsplit]
    return np.hstack([*converged, [segment_starts, sizes]])


class _LagScan:
    """Finds runs by comparing concatenated segments with themselves at increasing word lags.

    At each lag, a segment is split into blocks small enough that every run repeats at least one
    full block. Rolling hashes test a block in constant time, so scanning all lags of n words takes
    about O(n log n). Hashes only select candidates: runs are confirmed by exact word comparison
    around the matching blocks.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, rule: RunRule):
        self._symbols = symbols
        self._bounds = bounds
        self._rule = rule
        factors = np.full(len(symbols) + 1, HASH_BASE, np.uint64)
        factors[0] = 1
        self._powers = np.cumprod(factors)
        terms = mix_hashes(symbols.astype(np.uint64) + np.uint64(1)) * self._powers[:-1]
        self._sums = np.cumsum(np.insert(terms, 0, 0))

    def runs(self, min_lag: int, end_lag: int, known: np.ndarray) -> np.ndarray:
        """Find runs at lags in ``[min_lag, end_lag)``, given the ``known`` runs at smaller lags."""
        span_starts, span_ends, lags = self._candidates(min_lag, end_lag, known)
        indices = concat_ranges(span_starts, span_ends - span_starts)
        span_ids = np.repeat(np.arange(len(lags)), span_ends - span_starts)
        is_equal = self._symbols[indices] == self._symbols[indices + lags[span_ids]]
        starts, match_lengths = _find_flag_runs(is_equal, span_ids)
        periods = lags[span_ids[starts]]
        candidates = np.stack([indices[starts], match_lengths + periods, periods])
        return candidates[:, match_lengths + periods >= self._rule.shortest(periods)]

    def _candidates(self, min_lag: int, end_lag: int, known: np.ndarray) -> np.ndarray:
        """Return start, end and lag of each span of matching blocks, padded by a block per side."""
        max_lags = np.diff(self._bounds) // self._rule.min_repeats
        n_lags = np.clip(max_lags + 1, min_lag, end_lag) - min_lag
        lags = concat_ranges(np.full(len(n_lags), min_lag), n_lags)
        begins = np.repeat(self._bounds[:-1], n_lags)
        ends = np.repeat(self._bounds[1:], n_lags)
        widths = (self._rule.shortest(lags) - lags + 1) // 2
        n_blocks = (ends - lags - begins) // widths
        lag_idx = np.repeat(np.arange(len(lags)), n_blocks)
        blocks = begins[lag_idx] + widths[lag_idx] * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        starts, counts = _find_flag_runs(
            self._recurs(blocks, widths[lag_idx], lags[lag_idx]), lag_idx
        )
        begin, end, lag, width = np.stack([begins, ends, lags, widths])[
            :, lag_idx[starts]
        ]
        low = blocks[starts]
        high = blocks[starts] + counts * width
        # Inside a known run, words recur only at multiples of its period.
        max_known_end = np.maximum.accumulate(np.r_[0, known[0] + known[1]])
        is_new = max_known_end[known[0].searchsorted(low, "right")] < high + lag
        spans = np.maximum(low - width, begin), np.minimum(high + width, end - lag), lag
        return np.stack(spans)[:, is_new]

    def _recurs(
        self, starts: np.ndarray, widths: np.ndarray, lags: np.ndarray
    ) -> np.ndarray:
        block_hashes = self._sums[starts + widths] - self._sums[starts]
        lagged_hashes = self._sums[starts + lags + widths] - self._sums[starts + lags]
        return block_hashes * self._powers[lags] == lagged_hashes


def _find_flag_runs(
    flags: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal runs of true flags within each group."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1] & (groups[1:] == groups[:-1])
    starts = np.flatnonzero(flags & ~continues_run[:-1])
    return starts, np.flatnonzero(flags & ~continues_run[1:]) + 1 - starts


def _covered_positions(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return the indices below ``size`` covered by at least one ``[start, end)`` interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.flatnonzero(np.cumsum(deltas))


def _remove_words(
    texts: list[bytes], words: Words, dropped: np.ndarray, changed: np.ndarray
) -> pa.BinaryArray:
    """Remove the ``dropped`` words from each ``changed`` text; return null for the other texts."""
    ends = words.starts + words.lengths
    dropped_bytes = concat_ranges(ends[dropped - 1], ends[dropped] - ends[dropped - 1])
    text_offsets = offsets([len(text) + 1 for text in texts])
    bounds = dropped_bytes.searchsorted(text_offsets)
    results = [None] * len(texts)
    for i in np.flatnonzero(changed):
        local_indices = dropped_bytes[bounds[i] : bounds[i + 1]] - text_offsets[i]
        results[i] = np.delete(
            np.frombuffer(texts[i], np.uint8), local_indices
        ).tobytes()
    return pa.array(results, pa.binary())
