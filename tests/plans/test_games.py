import pytest

from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.plans import games, games_sql
from tests.support import assert_matches_sql, query_name, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (games.game_details_dedupe, games_sql.GAME_DETAILS_DEDUPE),
        (games.game_grouping_sets, games_sql.GAME_GROUPING_SETS),
        (games.game_leaders, games_sql.GAME_LEADERS),
        (games.team_best_90_game_stretch, games_sql.TEAM_BEST_90_GAME_STRETCH),
        (games.player_scoring_streaks, games_sql.PLAYER_SCORING_STREAKS),
        (games.points_by_prior_scoring_class, games_sql.POINTS_BY_PRIOR_SCORING_CLASS),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


def test_totals_match_sql_without_broadcast_joins(spark, rough_dir, no_broadcast):
    totals = games.game_grouping_sets(spark, rough_dir)
    assert_matches_sql(totals, games_sql.GAME_GROUPING_SETS, rough_dir)


def test_deduplication_is_idempotent(spark, rough_dir):
    deduped = games.game_details_dedupe(spark, rough_dir)
    assert collect_rows(
        deduplicate(deduped, games.PLAYER_GAME_KEY, prefer=["pts"])
    ) == collect_rows(deduped)


def test_team_win_is_counted_once_per_game(frame):
    details = [
        {"game_id": 1, "team_id": 5, "player_id": player} for player in (1, 2, 2)
    ]
    game_rows = [
        {"game_id": 1, "visitor_team_id": 5},
        {"game_id": 1, "home_team_wins": 0},
    ]
    totals = games.aggregate_game_totals(
        frame("game_details", details), frame("games", game_rows)
    )
    assert collect_rows(totals)[-1] == ("team", None, 5, None, 0, 1, 1)


@pytest.fixture
def two_games(frame):
    """Two games won by team 5, in 2020 and 2021. Ada plays for team 5 only in 2020."""
    columns = "game_id", "team_id", "player_id", "player_name", "pts"
    details = [
        (1, 5, 1, "Ada", 30),
        (1, 6, 2, "Bo", 10),
        (2, 6, 1, "Ada", 8),
        (2, 6, 2, "Bo", 20),
    ]
    details.append((2, 5, 3, "Cy", None))
    game_rows = [{"game_id": n, "season": 2019 + n, "home_team_id": 5} for n in (1, 2)]
    return (
        frame("game_details", [dict(zip(columns, row)) for row in details]),
        frame("games", [game | {"home_team_wins": 1} for game in game_rows]),
    )


def test_ranks_leaders_per_level_and_breaks_ties_by_lowest_id(two_games):
    assert collect_rows(
        games.rank_leaders(games.aggregate_game_totals(*two_games), k=2)
    ) == [
        ("player_season", 1, 1, None, 2020, 30),
        ("player_season", 2, 2, None, 2021, 20),
        ("player_team", 1, 1, 5, None, 30),
        ("player_team", 2, 2, 6, None, 30),
        ("team", 1, None, 5, None, 2),
        ("team", 2, None, 6, None, 0),
    ]


def test_points_are_attributed_to_prior_season_scoring_class(frame, two_games):
    history = frame(
        """player_name string, scoring_class string, is_active boolean, start_season int,
        end_season int""",
        [("Ada", "star", True, 2018, 2019), ("Ada", "good", False, 2020, 2021)],
    )
    assert collect_rows(games.points_by_prior_class(*two_games, history)) == [
        (2020, "star", True, 1, 30, 30),
        (2020, "unknown", False, 1, 10, 10),
        (2021, "good", False, 1, 8, 8),
        (2021, "unknown", False, 1, 20, 20),
    ]
