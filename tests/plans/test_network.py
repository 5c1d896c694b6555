from collections import Counter

import pytest

from tallyhouse.plans import network
from tallyhouse.plans.games_sql import deduplicate_game_details_sql
from tests import graphs
from tests.support import collect_rows, collect_sql_rows


@pytest.fixture
def lines(data_dir):
    dedupe_sql = deduplicate_game_details_sql("pts", "team_id", "team_abbreviation")
    return collect_sql_rows(
        f"SELECT game_id, team_abbreviation, player_id FROM ({dedupe_sql})", data_dir
    )


@pytest.fixture
def shared_games(lines):
    return graphs.build_edge_weights([(game, player) for game, _, player in lines])


def test_teammate_components(spark, data_dir, lines):
    memberships = [
        (player if team is None else (game, team), player)
        for game, team, player in lines
    ]
    expected = graphs.find_connected_components(graphs.build_edge_weights(memberships))
    assert collect_rows(network.teammate_components(spark, data_dir)) == expected


def test_opponents_and_players_without_a_team_are_not_teammates(frame):
    teams = {1: "A", 2: "A", 3: "B", 4: None, 5: None}
    details = [
        {"game_id": 1, "player_id": player, "team_abbreviation": teams[player]}
        for player in teams
    ]
    components = collect_rows(
        network.find_teammate_components(frame("game_details", details))
    )
    assert components == [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1), (5, 5, 1)]


def test_player_separation(spark, data_dir, lines, shared_games):
    game_counts = Counter(player for _, _, player in lines)
    source = min(
        game_counts, key=lambda player: (-game_counts[player], player), default=None
    )
    hops = graphs.compute_distances(shared_games, source) if game_counts else {}
    expected = [(player, source, hops.get(player)) for player in sorted(game_counts)]
    assert collect_rows(network.player_separation(spark, data_dir)) == expected


def test_player_centrality(spark, data_dir, shared_games):
    expected = [
        (player, len(shared_games[player]), pytest.approx(score, rel=1e-10))
        for player, score in sorted(graphs.page_rank(shared_games).items())
    ]
    assert collect_rows(network.player_centrality(spark, data_dir)) == expected
