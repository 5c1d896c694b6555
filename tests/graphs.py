"""In-memory reference implementations of graph algorithms, with every edge materialized."""

from collections import Counter, defaultdict, deque
from itertools import permutations


def build_edge_weights(memberships):
    """Build an adjacency map weighted by the number of groups each pair of members shares."""
    groups = defaultdict(set)
    for group, member in memberships:
        groups[group].add(member)
    weights = {member: Counter() for _, member in memberships}
    for members in groups.values():
        for src, dst in permutations(members, 2):
            weights[src][dst] += 1
    return weights


def compute_distances(weights, source):
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbor in weights[node].keys() - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def find_connected_components(weights):
    """Return ``(node, smallest node in its component, component size)`` for each node."""
    reachable = {node: compute_distances(weights, node) for node in sorted(weights)}
    return [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]


def page_rank(weights, damping=0.85, iterations=20):
    scores = {node: 1 / len(weights) for node in weights}
    for _ in range(iterations):
        contributions = Counter()
        for node, neighbors in weights.items():
            targets = neighbors or Counter(weights.keys())
            share = scores[node] / targets.total()
            contributions.update(
                {target: share * weight for target, weight in targets.items()}
            )
        scores = {
            key: (1 - damping) / len(weights) + damping * contributions[key]
            for key in weights
        }
    return scores
