"""Suffix array construction and search within a single shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling (Manber and Myers, 1993). Each pass sorts only the suffixes still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    active = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(active):
        key_order = np.argsort(keys)
        starts = order[active][key_order]
        keys = keys[key_order]
        order[active] = starts
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, active, 0)) + 1
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        active, starts = active[is_tied], starts[is_tied]
        keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def matching_ranges(
    symbols: np.ndarray,
    order: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of suffixes in ``order`` prefixed by each ``patterns[start:start + length]``.

    The binary searches are vectorized and advance one symbol at a time. ``symbols`` must end with
    a sentinel that appears in no pattern.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(order))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (lengths > depth))
        targets = patterns[starts[active] + depth]
        low[active] = _bisect(
            symbols[depth:], order, low[active], high[active], targets
        )
        high[active] = _bisect(
            symbols[depth:], order, low[active], high[active], targets + 1
        )
    return low, high


def sorted_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns:
        The indices into ``starts`` in suffix order, and the length of each suffix's longest common
        prefix (LCP) with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy()
    prefixes = prefixes[order]
    differs = prefixes[1:] != prefixes[:-1]
    first_diff = differs.argmax(axis=1)
    lcp = np.zeros(len(starts), np.int64)
    lcp[1:] = np.where(
        differs[np.arange(len(first_diff)), first_diff], first_diff, depth
    )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, per sorted suffix, the length of its longest prefix that also starts earlier.

    The best match is the previous or next suffix in sorted order with a smaller position
    (Crochemore and Ilie, 2008). Factors shorter than ``min_length`` are reported as 0.

    Args:
        positions: the start offset of each suffix.
        lcp: each suffix's longest common prefix length with its predecessor; 0 for the first.
    """
    previous_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.r_[0, lcp[:0:-1]], min_length
    )
    return np.maximum(previous_lcp, next_lcp[::-1])


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray, min_length: int):
    """Compute the LCP with the nearest preceding suffix at a smaller position by pointer jumping."""
    previous = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        previous[active] = previous[skipped]
        active = active[lengths[active] >= min_length]
    return np.where(lengths >= min_length, lengths, 0)


def _bisect(symbols, order, low, high, targets) -> np.ndarray:
    """Return the first index in each ``low:high`` whose suffix starts with a symbol >= its target."""
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[order[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low
