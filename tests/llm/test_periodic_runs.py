import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import periodic_runs
from tallyhouse.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    runs_in,
    find_candidate_segments,
)
from tests.llm.support import (
    assert_ignores_other_columns,
    assert_preserves_extra_columns,
    remove_repeated_runs,
    make_text,
    find_runs_brute_force,
)
from tests.support import get_physical_plan, collect_rows

# Recursively repeat and concatenate short random sequences to generate nested runs.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 3), max_size=4),
    lambda inner: st.builds(
        lambda a, n, b: (a * n + b)[:300], inner, st.integers(1, 7), inner
    ),
    max_leaves=8,
)


def runs(symbols, rule=RunRule()):
    result = runs_in(np.array(symbols, np.int64), np.array([0, len(symbols)]), rule)
    return [tuple(run) for run in result.T.tolist()]


@given(NESTED_REPEATS, st.builds(RunRule, st.integers(1, 12), st.integers(3, 5)))
@settings(max_examples=400, deadline=None, derandomize=True)
def test_runs_match_brute_force(symbols, rule):
    expected = find_runs_brute_force(symbols, rule.min_words, rule.min_repeats)
    assert runs(symbols, rule) == expected


@pytest.mark.parametrize(("name", "value"), [("HASH_BASE", 0), ("SPLITTING_PASSES", 0)])
def test_runs_are_independent_of_hash_collisions_and_splitting(
    monkeypatch, name, value
):
    monkeypatch.setattr(periodic_runs, name, value)
    rng = random.Random(2)
    for _ in range(100):
        segments = [rng.choices(range(3), k=rng.randint(1, 5)) * rng.randint(1, 9)] * 2
        symbols = (
            segments[0] + rng.choices(range(3), k=3) + segments[1]
        ) * rng.randint(1, 4)
        assert runs(symbols) == find_runs_brute_force(symbols)


def test_splitting_narrows_candidates_to_periodic_segment():
    symbols = np.array([7, 7, 7, 8, 7, *[1, 2] * 4, 9, 1, 2])
    segments = find_candidate_segments(symbols, np.array([0, len(symbols)]), RunRule())
    assert segments.tolist() == [[5], [8]]


@pytest.mark.parametrize(
    ("symbols", "expected"),
    [
        ([0] * 500_000, [(0, 500_000, 1)]),
        (list(range(100_000)) * 5, [(0, 500_000, 100_000)]),
        ([start + step for start in range(50_000) for step in range(4)], []),
    ],
    ids=["one word", "long period", "sliding window"],
)
def test_avoids_quadratic_time_on_long_texts(symbols, expected):
    assert runs(symbols) == expected


def test_runs_match_brute_force_and_respect_document_boundaries(corpus):
    rng = random.Random(5)
    texts = ["a a a"] * 8 + [
        " ".join(
            " ".join(rng.choices(["a", "A", "é"], k=size) * size) for size in sizes
        )
        for sizes in (rng.choices(range(1, 7), k=4) for _ in range(60))
    ]
    result = find_runs(corpus(texts).coalesce(1).sortWithinPartitions("doc_id"))
    for text, (_, n_words, doc_runs, n_dropped, collapsed) in zip(
        texts, collect_rows(result), strict=True
    ):
        words = text.split()
        assert doc_runs == find_runs_brute_force(words)
        assert collapsed.split() == remove_repeated_runs(words, doc_runs)
        assert (n_words, n_dropped) == (len(words), len(words) - len(collapsed.split()))


def test_collapse_removes_only_repeats_and_preserves_whitespace(corpus):
    texts = [
        " Start:\tho hum ho\nhum ho hum  ho hum ho!\n\nEnd ",
        "no\xa0no no no no no ",
    ]
    assert collect_rows(collapse_runs(corpus(texts))) == [
        (0, " Start:\tho hum ho!\n\nEnd "),
        (1, texts[1]),
    ]


def test_handles_edge_case_rows(corpus, frame):
    passage = make_text(1, 40_000)
    periodic_text = "x " * 6
    documents = corpus(
        [
            (1, None),
            (1, ""),
            (2, f"{passage} " * 4),
            (None, periodic_text),
            (None, periodic_text),
        ]
    )
    assert collect_rows(find_runs(documents), "doc_id", "runs", "text") == [
        *[(None, [(0, 6, 1)], "x ")] * 2,
        (1, [], None),
        (1, [], ""),
        (2, [(0, 160_000, 40_000)], f"{passage} "),
    ]
    assert collect_rows(find_runs(corpus([]))) == []
    assert_ignores_other_columns(find_runs, corpus([periodic_text, None]))
    assert_preserves_extra_columns(collapse_runs, corpus([periodic_text, None]))
    collapsed = collapse_runs(
        frame("doc_id int, text string, n_chars int", [(1, periodic_text, 12)])
    )
    assert collect_rows(collapsed) == [
        (1, "x ", 2)
    ] and "Exchange" not in get_physical_plan(collapsed)
    with pytest.raises(ValueError, match="min_repeats"):
        RunRule(min_repeats=2)
