from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.anchors import Anchoring
from tallyhouse.llm.suffixes import (
    longest_previous_factors,
    sorted_suffixes,
    suffix_array,
)

small_alphabet_sequences = st.lists(st.integers(0, 2), max_size=80)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(small_alphabet_sequences)
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@deterministic_settings
@given(small_alphabet_sequences, st.integers(1, 6))
def test_previous_factors_are_the_longest_earlier_matches(symbols, min_length):
    depth, data = 6, bytes(symbols) + b"\0\0\0\0\0\0"
    starts = np.arange(len(symbols))
    order, lcp = sorted_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    for start, factor in zip(
        starts[order], longest_previous_factors(starts[order], lcp, min_length)
    ):
        earlier_matches = (
            commonprefix([data[i:], data[start : start + depth]]) for i in range(start)
        )
        longest = max(map(len, earlier_matches), default=0)
        assert factor == (longest if longest >= min_length else 0)


@deterministic_settings
@given(
    st.lists(small_alphabet_sequences.map(bytes), min_size=1, max_size=4),
    st.integers(1, 24),
    st.booleans(),
)
def test_segments_cover_each_window_once_with_consistent_anchor(texts, window, refined):
    texts += [texts[0] * 9, b"a" * 600]
    anchoring = (
        Anchoring.coarsest(window).finer() if refined else Anchoring.coarsest(window)
    )
    anchors = {}
    for text, segments in zip(
        texts, anchoring.segments(texts).to_pylist(), strict=True
    ):
        covered_starts = []
        for segment in segments:
            starts = range(
                segment["start"], segment["start"] + segment["size"] - window + 1
            )
            windows = {text[start : start + window] for start in starts}
            assert 0 < len(starts) <= anchoring.choices
            assert segment["periodic"] or len(windows) == len(starts)
            assert {
                anchors.setdefault(substring, segment["anchor"])
                for substring in windows
            } == {segment["anchor"]}
            covered_starts += starts
        assert covered_starts == list(range(len(text) - window + 1))
