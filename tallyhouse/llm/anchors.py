"""Minimizer-based text segmentation, in which identical byte windows get identical anchors.

A *window* is a fixed-length substring that slides one byte at a time. Its *anchor* is the minimum
hash of its k-grams (a minimizer; Roberts et al., 2004). The anchor depends only on the window's
content, and adjacent windows usually share it, so a *segment* of consecutive windows can be
shuffled as a single row.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tallyhouse.llm.texts import (
    mix_hashes,
    offsets,
    concat_ranges,
    build_struct_list_array,
)

MAX_CHOICES = 256
WINDOW_BATCH_SIZE = 1 << 15
REFINEMENT = 4

SEGMENTS_SCHEMA = (
    "array<struct<anchor: bigint, start: int, size: int, periodic: boolean>>"
)


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme with windows of ``window`` bytes and ``choices`` k-grams per window.

    Fewer choices mean longer k-grams, which are more selective but produce shorter segments. With
    one choice, the anchor is the hash of the whole window.
    """

    window: int
    choices: int

    @classmethod
    def coarsest(cls, window: int) -> "Anchoring":
        """Create a scheme whose k-grams are about half a window long."""
        if window < 1:
            raise ValueError("window must be at least 1")
        return cls(window, min((window + 1) // 2, MAX_CHOICES))

    def finer(self) -> "Anchoring":
        """Return a scheme with longer k-grams, to split up anchors shared by too many texts."""
        return replace(self, choices=max(self.choices // REFINEMENT, 1))

    def segments(self, texts: list[bytes]) -> pa.ListArray:
        """Split each text into segments (``SEGMENTS_SCHEMA``) that cover each window exactly once.

        ``start`` and ``size`` are in bytes. Only a ``periodic`` segment can have duplicate windows.
        Periodic text can keep one anchor indefinitely, but is split as finely as any other text.
        """
        bounds = offsets([len(text) for text in texts])
        anchors, repeats = self._anchors(b"".join(texts))
        limits = np.maximum(bounds[1:] - self.window + 1, bounds[:-1])
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        cuts = np.unique(np.concatenate([anchor_changes, bounds, limits]))
        parts = -(-np.diff(cuts) // self.choices)
        cuts = np.repeat(cuts[:-1], parts) + self.choices * concat_ranges(
            np.zeros_like(parts), parts
        )
        text_idx = bounds.searchsorted(cuts, "right") - 1
        in_bounds = cuts < limits[text_idx]
        starts = cuts[in_bounds]
        ends = np.r_[cuts, bounds[-1]][1:][in_bounds]
        return build_struct_list_array(
            starts.searchsorted(bounds),
            anchor=anchors[starts].view(np.int64),
            start=starts - bounds[text_idx[in_bounds]],
            size=ends - starts + self.window - 1,
            periodic=repeats.searchsorted(ends) > repeats.searchsorted(starts, "right"),
        )

    def _anchors(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor, and the offsets of windows anchored by their last k-gram."""
        anchors = np.empty(max(len(data) - self.window + 1, 0), np.uint64)
        is_last = np.empty(len(anchors), bool)
        for start in range(0, len(anchors), WINDOW_BATCH_SIZE):
            batch = slice(start, start + WINDOW_BATCH_SIZE)
            batch_bytes = data[start : batch.stop + self.window - 1]
            hashes = _substring_hashes(batch_bytes, self.window - self.choices + 1)
            anchors[batch] = _widen_by_doubling(hashes, 1, self.choices, np.minimum)
            is_last[batch] = anchors[batch] == hashes[self.choices - 1 :]
        return anchors, np.flatnonzero(is_last)


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    span = 8 if length >= 8 else 1
    prefixes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    return _widen_by_doubling(
        prefixes, span, length, lambda left, right: mix_hashes(left) + right
    )


def _widen_by_doubling(
    values: np.ndarray, span: int, target_span: int, combine
) -> np.ndarray:
    """Widen a sliding-window aggregate from ``span`` to ``target_span`` positions by doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
