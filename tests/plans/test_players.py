import pytest

from tallyhouse.errors import MissingSnapshotError
from tallyhouse.operators.cumulative import AttributeStrategy
from tallyhouse.plans import players, players_sql
from tallyhouse.sources import catalog
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    query_name,
    collect_rows,
    list_parquet_files,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (players.players_season_load, players_sql.PLAYERS_SEASON_LOAD),
        (players.players_backfill, players_sql.PLAYERS_BACKFILL),
        (players.players_scd_job, players_sql.PLAYERS_SCD_JOB),
        (players.players_scd_backfill, players_sql.PLAYERS_SCD_BACKFILL),
        (players.players_scd_incremental, players_sql.PLAYERS_SCD_INCREMENTAL),
        (players.player_lifecycle_states, players_sql.PLAYER_LIFECYCLE_STATES),
        (players.players_history_unnest, players_sql.PLAYERS_HISTORY_UNNEST),
        (players.players_points_growth, players_sql.PLAYERS_POINTS_GROWTH),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


@pytest.fixture
def seasons(frame):
    return frame(
        "player_seasons",
        [
            {"player_name": "Ada", "season": 1995, "pts": 30, "college": "too early"},
            {"player_name": "Ada", "season": 1996, "pts": 21, "gp": 1},
            {
                "player_name": "Ada",
                "season": 1996,
                "pts": None,
                "gp": 80,
                "college": "North",
            },
            {"player_name": "Ada", "season": 1998, "pts": 10, "college": "South"},
            {"player_name": "ada", "season": 1997},
        ],
    )


def test_incremental_load_matches_backfill(spark, seasons, location):
    for season in 1996, 1997, 1997, 1998:
        players.load_season(seasons, season, location)
    stored = players.PLAYERS.read(spark, location)
    assert collect_rows(stored) == collect_rows(
        players.build_player_snapshots(seasons, 1996, 1998, AttributeStrategy.FIRST)
    )
    assert collect_rows(
        stored, "player_name", "current_season", "college", "scoring_class"
    ) == [
        ("Ada", 1996, "North", "star"),
        ("Ada", 1997, "North", "star"),
        ("Ada", 1998, "North", "bad"),
        ("ada", 1997, None, "bad"),
        ("ada", 1998, None, "bad"),
    ]


def test_load_raises_when_previous_season_is_missing(seasons, location):
    players.load_season(seasons, 1996, location)
    with pytest.raises(MissingSnapshotError, match="1997"):
        players.load_season(seasons, 1998, location)


def test_scd_merge_is_idempotent_and_preserves_previous_partition(seasons, location):
    snapshots = players.build_player_snapshots(seasons, 1996, 1998)
    players.backfill_player_history(snapshots, 1997, location)
    files_before = list_parquet_files(location)
    merged_rows = collect_rows(players.merge_player_history(snapshots, 1998, location))
    assert (
        collect_rows(players.merge_player_history(snapshots, 1998, location))
        == merged_rows
    )
    assert list_parquet_files(f"{location}/current_season=1997") == files_before


def test_rebuilds_class_history_from_catalog_table(spark, frame):
    database = catalog.create_unique_database(spark, "players")
    classes = [("Ada", 2001, "good"), ("Ada", 2002, "good")]
    classes += [("Ada", 2003, "bad"), ("Bo", 2003, "bad")]
    snapshots = frame(
        "player_name string, current_season int, scoring_class string", classes
    )
    catalog.overwrite_table(snapshots, f"{database}.players")
    history = players.rebuild_class_history(
        spark, f"{database}.players", f"{database}.history"
    )
    assert collect_rows(history) == [
        ("Ada", "bad", 2003, 2003),
        ("Ada", "good", 2001, 2002),
        ("Bo", "bad", 2003, 2003),
    ]


def test_points_growth_from_stored_snapshot_avoids_shuffle(seasons, location):
    growth = players.compute_points_growth(
        players.backfill_players(seasons, 1998, 1998, location)
    )
    assert "Exchange" not in get_physical_plan(growth)
    assert collect_rows(growth, "ratio_most_recent_to_first") == [(None,), (10 / 21,)]


def test_partial_backfill_leaves_existing_rows_unchanged(spark, seasons, location):
    expected = collect_rows(players.backfill_players(seasons, 1996, 1998, location))
    rebuilt = players.backfill_players(seasons, 1996, 1996, location)
    assert collect_rows(rebuilt, "college") == [("South",)]
    assert collect_rows(players.PLAYERS.read(spark, location)) == expected


def test_player_transitions_through_all_lifecycle_states(spark, frame, tmp_path):
    season_rows = [
        {"player_name": "Ada", "season": season} for season in (2018, 2019, 2022)
    ]
    frame("player_seasons", season_rows).write.parquet(
        str(tmp_path / "player_seasons.parquet")
    )
    states = players.player_lifecycle_states(spark, str(tmp_path))
    assert [row[-1] for row in collect_rows(states)] == [
        "New",
        "Continued Playing",
        "Retired",
        "Stayed Retired",
        "Returned from Retirement",
    ]
