import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm import search
from tallyhouse.llm.search import Scoring, rank_documents
from tallyhouse.llm.sharing import build_sharing_graph
from tests.llm.support import make_text, with_clashing_columns
from tests.support import (
    collect_executed_plan_nodes,
    sort_records,
    sum_plan_metric,
    collect_rows,
)

QUERIES_SCHEMA = "item_id string, text string"
VOCABULARY = [*"the of And É é 7 x_y".split(), *(f"w{i}" for i in range(60))]


def make_random_phrase(rng, n_words):
    weights = [1 / (1 + rank) for rank in range(len(VOCABULARY))]
    return ", ".join(rng.choices(VOCABULARY, weights, k=n_words))


def search_brute_force(documents, queries, k, scoring=Scoring()):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if tokenize(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(tokenize(text))

    def score_term(term, counts):
        length_norm = (
            100
            - scoring.length_percent
            + scoring.length_percent * counts.total() * n_docs // n_terms
        )
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (
            10**9
            * counts[term]
            // (1000 * counts[term] + scoring.saturation * length_norm)
        )

    expected = []
    for item_id, terms in query_terms.items():
        hits = [
            (i, sum(score_term(t, counts) for t in terms & counts.keys()))
            for i, counts in term_counts
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        expected += [
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1] > 0
        ]
    return sort_records(expected)


def collect_subtree_terms(nodes, node):
    return [
        *node.terms,
        *(
            term
            for child in node.parts
            for term in collect_subtree_terms(nodes, nodes[child])
        ),
    ]


def test_sharing_graph_sums_each_query_term_once_with_fewer_additions():
    rng = random.Random(1)
    queries = [
        set(make_random_phrase(rng, rng.randrange(30)).split(", ")) for _ in range(150)
    ]
    nodes = build_sharing_graph(queries)
    shared = nodes[: -len(queries)]
    roots = nodes[-len(queries) :]
    assert [sorted(collect_subtree_terms(nodes, root)) for root in roots] == list(
        map(sorted, queries)
    )
    assert all(
        child < index for index, node in enumerate(nodes) for child in node.parts
    )
    ref_counts = Counter(child for node in nodes for child in node.parts)
    assert set(ref_counts) == set(range(len(shared))) and min(ref_counts.values()) > 1
    additions = sum(len(node.terms) + len(node.parts) for node in nodes)
    assert additions < 0.8 * sum(map(len, queries))


def test_common_preamble_becomes_one_shared_node():
    preamble = "which of the following statements is true".split()
    shared, *roots = build_sharing_graph([[*preamble, f"topic{i}"] for i in range(20)])
    assert sorted(shared.terms) == sorted(preamble)
    assert roots == [([f"topic{i}"], [0]) for i in range(20)]


@pytest.mark.parametrize(
    ("limits", "scoring"),
    [({}, Scoring()), ({"BLOCK_TERMS": 200, "ACCUMULATOR_CELLS": 90}, Scoring(12, 75))],
    ids=["at once", "in small blocks"],
)
def test_ranking_matches_brute_force(corpus, frame, monkeypatch, limits, scoring):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(2)
    documents = [
        (i * 37 % 401, make_random_phrase(rng, rng.choice([1, 2, 9, 80])))
        for i in range(400)
    ]
    queries = [(f"q{i}", make_random_phrase(rng, i % 15)) for i in range(40)]
    result = rank_documents(
        corpus(documents), frame(QUERIES_SCHEMA, queries), 7, scoring
    )
    assert collect_rows(result) == search_brute_force(documents, queries, 7, scoring)


def test_handles_edge_case_rows(corpus, frame):
    long_text = f"{make_text(1, 1000)} " * 300 + "Needle"
    documents = [
        (None, "pin"),
        *[(3, "pin")] * 2,
        (1, None),
        (1, ""),
        (2, long_text),
        (4, "!"),
    ]
    queries = [
        ("a", "needle"),
        ("a", "PIN pin"),
        (None, "pin"),
        ("b", None),
        ("c", long_text),
    ] * 2
    inputs = corpus(documents), frame(QUERIES_SCHEMA, [*queries, ("d", "absent")])
    actual = collect_rows(rank_documents(*map(with_clashing_columns, inputs)))
    assert actual == search_brute_force(documents, queries, 50)
    assert [row[1:3] for row in actual if row[0] is None] == [(1, 3), (2, 3), (3, None)]
    assert collect_rows(rank_documents(corpus([]), inputs[1])) == []
    assert collect_rows(rank_documents(corpus([None]), inputs[1])) == []
    assert collect_rows(rank_documents(inputs[0], frame(QUERIES_SCHEMA))) == []


def test_prunes_tied_scores_before_shuffle(spark, frame):
    documents = spark.range(30_000, numPartitions=4)
    documents = documents.selectExpr(
        "-id AS doc_id", "if(id % 3 = 0, 'same', hex(id)) AS text"
    )
    result = rank_documents(documents, frame(QUERIES_SCHEMA, [("q", "same")]), k=2)
    assert (
        sum_plan_metric(
            collect_executed_plan_nodes(result), "Exchange", "shuffleRecordsWritten"
        )
        <= 16
    )
    assert collect_rows(result, "rank", "doc_id") == [(1, -29_997), (2, -29_994)]


def test_length_normalization_is_exact_for_large_corpus():
    damping = Scoring().damping(np.array([10**8]), n_documents=10**11, n_terms=10**14)
    assert damping.tolist() == [20 * (50 + 5 * 10**6)]
