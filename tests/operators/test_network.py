import random
from itertools import combinations

import pytest

from tallyhouse.operators.centrality import count_neighbors, page_rank
from tallyhouse.operators.joins import single_pass_join
from tallyhouse.operators.network import connected_components, shortest_path_lengths
from tallyhouse.operators.pairs import generate_pairs
from tests import graphs
from tests.support import collect_rows

MEMBERSHIPS_SCHEMA = "group int, member bigint"


@pytest.fixture(scope="module")
def network():
    """Memberships with small groups, two large overlapping groups, isolated nodes and min/max int64 IDs."""
    rng = random.Random(4)
    members = [*range(-150, 150), 2**63 - 1, -(2**63)]
    sizes = [rng.randint(1, 3) for _ in range(90)] + [100, 70]
    groups = [rng.sample(members, size) for size in sizes] + [
        [1000],
        [1000],
        members[-2:],
    ]
    return [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]


@pytest.fixture(params=["broadcast", "shuffle"])
def memberships(request, frame, network):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
    return frame(MEMBERSHIPS_SCHEMA, network)


def test_connected_components(memberships, network):
    assert collect_rows(
        connected_components(memberships)
    ) == graphs.find_connected_components(graphs.build_edge_weights(network))


def test_a_long_chain_is_one_component(frame):
    chain = frame(
        MEMBERSHIPS_SCHEMA, [(n, n + offset) for n in range(500) for offset in (0, 1)]
    )
    assert collect_rows(connected_components(chain)) == [
        (n, 0, 501) for n in range(501)
    ]


def test_shortest_path_lengths(frame, memberships, network):
    weights = graphs.build_edge_weights(network)
    source = network[-10][1]
    expected = graphs.compute_distances(weights, source)
    actual = shortest_path_lengths(memberships, frame("member bigint", [(source,)]))
    assert collect_rows(actual) == [
        (member, expected.get(member)) for member in sorted(weights)
    ]


@pytest.mark.parametrize("ids_per_list", [2, 1000])
def test_page_rank(memberships, network, ids_per_list):
    scores = dict(
        collect_rows(page_rank(memberships, iterations=6, ids_per_list=ids_per_list))
    )
    assert scores == pytest.approx(
        graphs.page_rank(graphs.build_edge_weights(network), iterations=6), rel=1e-10
    )


@pytest.mark.parametrize("small_group", [2, 64])
def test_neighbor_counts(memberships, network, small_group):
    expected = {
        member: len(neighbors)
        for member, neighbors in graphs.build_edge_weights(network).items()
    }
    assert dict(collect_rows(count_neighbors(memberships, small_group))) == expected


def test_count_neighbors_scales_linearly_with_two_large_groups(frame, monkeypatch):
    def count_joined_rows(size):
        def counting_join(*args):
            joined = single_pass_join(*args)
            counts.append(joined.count())
            return joined

        counts = []
        monkeypatch.setattr(
            "tallyhouse.operators.centrality.single_pass_join", counting_join
        )
        rows = [
            (group, n * 1_000_003) for n in range(size) for group in (-1, -2, n // 2)
        ]
        actual = count_neighbors(frame(MEMBERSHIPS_SCHEMA, rows))
        assert collect_rows(actual, "num_neighbors") == [(size - 1,)] * size
        return sum(counts)

    assert count_joined_rows(4000) <= 2.05 * count_joined_rows(2000) < 30_000


@pytest.mark.parametrize("members_per_block", [7, 512])
def test_generates_each_pair_once_per_group(memberships, network, members_per_block):
    pairs = generate_pairs(
        memberships, "group", "member", members_per_block=members_per_block
    )
    expected_pairs = [(a[1], b[1]) for a, b in combinations(network, 2) if a[0] == b[0]]
    actual = collect_rows(
        pairs.selectExpr("subject.member AS high", "object.member AS low")
    )
    assert actual == sorted((max(pair), min(pair)) for pair in expected_pairs)
