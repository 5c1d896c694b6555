"""Frequent term set mining across queries, so each shared partial sum is computed only once."""

from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Iterator, Sequence
from heapq import nlargest
from typing import NamedTuple

import numpy as np

# Each pass searches for pairs among this many of the most frequent operands. Unpaired operands are
# summed separately for each query, so these limits affect performance but not results.
OPERANDS_PER_PASS = 512
MINING_PASSES = 64


class Node(NamedTuple):
    """A graph node that sums its own ``terms`` and the earlier nodes indexed by ``parts``."""

    terms: list[Hashable]
    parts: list[int]


class _Pair:
    """Two operands, each a term or a nested pair, that co-occur in multiple queries."""

    def __init__(self, *operands: Hashable):
        self.operands = operands


def build_sharing_graph(queries: Sequence[Collection[Hashable]]) -> list[Node]:
    """Return nodes for the shared term sets in topological order, followed by one node per query.

    Each query term is reachable from the query's node by exactly one path, and every shared node
    has at least two parents.
    """
    queries_by_operand, pairs = _merge_frequent_pairs(queries)
    roots = [[] for _ in queries]
    for operand, query_indices in queries_by_operand.items():
        for query_index in query_indices:
            roots[query_index].append(operand)
    operand_groups = [*roots, *(pair.operands for pair in pairs)]
    ref_counts = Counter(operand for operands in operand_groups for operand in operands)
    shared_node_ids = {
        pair: node_id
        for node_id, pair in enumerate(p for p in pairs if ref_counts[p] > 1)
    }

    def build_node(operands: Sequence[Hashable]) -> Node:
        """Build a node, inlining single-use pairs so that they flatten into larger term sets."""
        terms, children, stack = [], [], list(operands)
        while stack:
            if (operand := stack.pop()) in shared_node_ids:
                children.append(shared_node_ids[operand])
            elif isinstance(operand, _Pair):
                stack += operand.operands
            else:
                terms.append(operand)
        return Node(terms, children)

    return [
        *(build_node(pair.operands) for pair in shared_node_ids),
        *map(build_node, roots),
    ]


def _merge_frequent_pairs(
    queries: Sequence[Collection[Hashable]],
) -> tuple[dict, list[_Pair]]:
    """Iteratively merge the most frequently co-occurring operands into pairs.

    Returns a mapping from each operand to the queries that still reference it directly, and the
    pairs in creation order.
    """
    queries_by_operand, pairs = defaultdict(set), []
    for query_index, terms in enumerate(queries):
        for term in terms:
            queries_by_operand[term].add(query_index)
    candidates = list(queries_by_operand)
    for _ in range(MINING_PASSES):
        candidates = [
            operand for operand in candidates if len(queries_by_operand[operand]) > 1
        ]
        top_operands = nlargest(
            OPERANDS_PER_PASS,
            candidates,
            key=lambda operand: len(queries_by_operand[operand]),
        )
        index_pairs = _select_best_pairs(
            [queries_by_operand[operand] for operand in top_operands], len(queries)
        )
        new_pairs = [_Pair(top_operands[a], top_operands[b]) for a, b in index_pairs]
        if not new_pairs:
            break
        for pair in new_pairs:
            queries_by_operand[pair] = set.intersection(
                *(queries_by_operand[operand] for operand in pair.operands)
            )
            for operand in pair.operands:
                queries_by_operand[operand] -= queries_by_operand[pair]
        pairs += new_pairs
        candidates += new_pairs
    return queries_by_operand, pairs


def _select_best_pairs(
    users: list[set[int]], n_queries: int
) -> Iterator[tuple[int, int]]:
    """Greedily pair each operand with the unpaired operand it co-occurs with most often.

    ``users`` holds the query indices for each operand. A pair must share at least two queries.
    """
    incidence = np.zeros((len(users), n_queries), np.float32)
    for row, query_indices in zip(incidence, users):
        row[list(query_indices)] = 1
    cooccurrence = np.triu(incidence @ incidence.T, 1)
    for first, counts in enumerate(cooccurrence):
        second = counts.argmax()
        if counts[second] > 1:
            cooccurrence[second] = cooccurrence[:, second] = 0
            yield first, second
