import pytest

from tallyhouse.plans import actors, actors_sql
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    query_name,
    collect_rows,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (actors.actors_year_load, actors_sql.ACTORS_YEAR_LOAD),
        (actors.actors_backfill, actors_sql.ACTORS_BACKFILL),
        (actors.actors_scd_backfill, actors_sql.ACTORS_SCD_BACKFILL),
        (actors.actors_scd_incremental, actors_sql.ACTORS_SCD_INCREMENTAL),
    ],
    ids=query_name,
)
def test_matches_sql(result, statement, data_dir):
    assert_matches_sql(result, statement, data_dir)


@pytest.fixture
def films(frame):
    return frame(
        "actor_films",
        [
            ("Zed", "a1", "A", 1970, 5, 6.9, "f3"),
            ("Yan", "a1", "B", 1970, 5, 7.1, "f2"),
            (None, "a1", None, 1970, None, None, "f4"),
            ("Abe", "a1", "C", 1972, 5, None, "f1"),
            ("Undated", "a1", "D", None, 5, 9.9, "f5"),
        ],
    )


def test_incremental_yearly_loads_match_backfill(spark, films, location):
    for year in 1970, 1971, 1972, 1972:
        actors.load_year(films, year, location)
    stored = actors.ACTORS.read(spark, location)
    assert collect_rows(stored) == collect_rows(
        actors.actor_snapshots(films, 1970, 1972)
    )
    assert collect_rows(
        stored, "current_year", "actor", "films.filmid", "quality_class", "is_active"
    ) == [
        (1970, "Zed", ["f2", "f3", "f4"], "average", True),
        (1971, "Zed", ["f2", "f3", "f4"], "average", False),
        (1972, "Abe", ["f2", "f3", "f4", "f1"], "bad", True),
    ]


def test_backfill_completes_partially_loaded_range(films, location):
    actors.backfill_actors(films, 1970, 1971, location)
    stored = actors.backfill_actors(films, 1970, 1972, location)
    assert collect_rows(stored, "current_year") == [(1970,), (1971,), (1972,)]


def test_scd_history_plan_prunes_films_aggregation(films):
    history = actors.QUALITY_HISTORY.as_of(
        actors.actor_snapshots(films, 1970, 1972), 1972
    )
    assert "collect_list" not in get_physical_plan(history)
