import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.components import component_labels
from tallyhouse.llm.minhash import Similarity, as_bitmaps, estimate_similarities
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.storage import steps
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support import collect_rows


def group_duplicates_brute_force(texts, width):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), labels[i], labels[i] == i) for i in range(len(texts))]


def apply_random_edits(base_words, rng, n_edits):
    edited = list(base_words)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"x{rng.randrange(10**6)}"
    return edited


def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter():
    similarity = Similarity(shingle_words=1)
    estimates = []
    for seed in range(600):
        all_words = words(seed, [5, 50, 500][seed % 3])
        pair = [
            " ".join(part).encode()
            for part in (all_words, all_words[: len(all_words) * 4 // 5])
        ]
        (_, bands, parity), (_, other_bands, other_parity) = similarity.sketches(pair)
        assert (bands == other_bands).any()
        estimates.append(
            estimate_similarities(as_bitmaps([parity])[0], as_bitmaps([other_parity]))[
                0
            ]
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.std(estimates) < 0.023
    assert min(estimates) > similarity.least_estimate + 0.02


@pytest.mark.parametrize("chunk_nodes", [256, 6])
def test_groups_match_brute_force_regardless_of_chunk_size(
    corpus, monkeypatch, chunk_nodes
):
    monkeypatch.setattr(near_duplicates, "SMALL_CHUNK_NODES", chunk_nodes)
    rng = random.Random(1)
    cluster = [
        apply_random_edits(words(0, 90), rng, rng.randrange(1, 5)) for _ in range(90)
    ]
    variants = [apply_random_edits(doc, rng, 1) for doc in cluster[:30]]
    chain = [words(1, 400)[start : start + 100] for start in range(0, 300, 9)]
    texts = [" ".join(doc) for doc in cluster + variants + chain + cluster[:5]]
    texts += [f"{make_text(2, 30)} {make_text(i, 30)}" for i in range(10, 30)]
    rng.shuffle(texts)
    expected = group_duplicates_brute_force(texts, 4)
    assert 30 < sum(is_representative for *_, is_representative in expected) < 120
    assert collect_rows(near_duplicate_groups(corpus(texts), Similarity(4))) == expected


def test_threshold_is_exact_and_short_texts_form_one_shingle(corpus):
    short_doc = words(1, 103)
    long_doc = words(2, 1003)
    texts = [
        short_doc,
        short_doc[:83],
        long_doc,
        long_doc[:802],
        ["a", "b"],
        ["A\t", "b"],
        ["a"],
    ]
    texts = [" ".join(doc) for doc in [*texts, ["É"], ["é"]]]
    groups = near_duplicate_groups(corpus(texts), Similarity(4))
    assert [row[1] for row in collect_rows(groups, "doc_id", "component_id")] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


EDGE_CASE_ROWS = [
    (None, "only nameless"),
    (None, "shared text"),
    (1, None),
    (2, ""),
    (2, ""),
    (3, " \n"),
    (4, "shared text"),
    (4, "shared text"),
    (4, "Shared text"),
    (4, "something else"),
    (5, make_text(1, 200_000)),
    (6, f"{make_text(1, 200_000)} end"),
]


def test_groups_edge_case_rows_by_text(corpus):
    assert collect_rows(
        near_duplicate_groups(with_clashing_columns(corpus(EDGE_CASE_ROWS)))
    ) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 2, 3)],
        *[(4, 1, 4, True)] * 4,
        (5, 199_996, 5, True),
        (6, 199_997, 5, False),
    ]


def test_deduplication_keeps_one_row_per_group(corpus):
    expected = [EDGE_CASE_ROWS[i] for i in (0, 2, 3, 4, 5, 8, 9, 10)]
    assert collect_rows(drop_near_duplicates(corpus(EDGE_CASE_ROWS))) == expected
    assert_preserves_extra_columns(drop_near_duplicates, corpus(["a", "a", "b", None]))


def test_empty_table(corpus):
    assert collect_rows(drop_near_duplicates(corpus([]))) == []


def test_connected_components_converge_in_few_steps_on_long_chains(spark):
    edges = spark.range(200).selectExpr("id AS a", "id + 1 AS b").filter("a != 99")
    with steps(spark, "chain") as save:
        save_spy = Mock(wraps=save)
        labels = dict(collect_rows(component_labels(edges, save_spy), "node", "label"))
    assert len({labels[node] for node in range(100)}) == 1
    assert {labels[node] for node in range(100, 201)} == {labels[100]} != {labels[0]}
    assert save_spy.call_count < 30
