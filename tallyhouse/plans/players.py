"""The cumulative players table, its SCD Type 2 histories and downstream reports."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.histories import first_entry, growth_ratio, latest_entry
from tallyhouse.functions.labels import classify_tier
from tallyhouse.operators.cumulative import (
    CumulativeDimension,
    AttributeStrategy,
    LifecycleLabels,
    add_lifecycle_states,
    unnest_history,
)
from tallyhouse.operators.scd import Type2History
from tallyhouse.sources import catalog
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table

FIRST_SEASON = 1996
LAST_SEASON = 2022

# Exclusive lower bound on points per game for each scoring class.
SCORING_THRESHOLDS = ((20, "star"), (15, "good"), (10, "average"))
DEFAULT_SCORING_CLASS = "bad"

CAREER_STATES = LifecycleLabels(
    new="New",
    stayed_active="Continued Playing",
    left="Retired",
    returned="Returned from Retirement",
    stayed_away="Stayed Retired",
)

PLAYERS = Table(
    "players",
    """player_name string, height string, college string, country string, draft_year string,
    draft_round string, draft_number string,
    seasons array<struct<season: int, gp: double, pts: double, reb: double, ast: double>>,
    scoring_class string, years_since_last_active int, is_active boolean, current_season int""",
    partition_by=("current_season",),
)
PLAYERS_HISTORY = Table(
    "players_history_scd",
    """player_name string, scoring_class string, is_active boolean, start_season int,
    end_season int, current_season int""",
    partition_by=("current_season",),
)

PLAYER_DIMENSION = CumulativeDimension(
    keys=("player_name",),
    period="current_season",
    history="seasons",
    tier="scoring_class",
    attributes=(
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    ),
    keep=AttributeStrategy.FIRST,
    idle_periods="years_since_last_active",
)
SCORING_CLASS_SCD = Type2History(
    keys=("player_name",),
    period="current_season",
    tracked=("scoring_class",),
    start="start_date",
    end="end_date",
)
STATUS_SCD = Type2History(
    keys=("player_name",),
    period="current_season",
    tracked=("scoring_class", "is_active"),
    start="start_season",
    end="end_season",
)


def scoring_class(points: Column) -> Column:
    """Map a season's points per game to a scoring class."""
    return classify_tier(points, SCORING_THRESHOLDS, DEFAULT_SCORING_CLASS)


def build_season_observations(player_seasons: DataFrame) -> DataFrame:
    """Deduplicate to one row per player and season, using the highest-scoring row's stats."""
    top_stats = F.max(F.struct("pts", "gp", "reb", "ast"))
    entry = F.struct(
        "season", *[top_stats[name].alias(name) for name in ("gp", "pts", "reb", "ast")]
    )
    return (
        player_seasons.filter(F.col("season") >= FIRST_SEASON)
        .groupBy("player_name", "season")
        .agg(
            *[F.max(name).alias(name) for name in PLAYER_DIMENSION.attributes],
            F.array(entry).alias("seasons"),
            scoring_class(F.max("pts")).alias("scoring_class"),
        )
        .withColumnRenamed("season", "current_season")
    )


def build_player_snapshots(
    player_seasons: DataFrame,
    first: int,
    last: int,
    keep: AttributeStrategy = AttributeStrategy.FIRST,
) -> DataFrame:
    """Build the snapshots for seasons ``first`` through ``last`` without writing them.

    A snapshot is independent of the requested range: ``GREATEST`` takes the maximum of each
    attribute over all seasons, including those after ``last``.
    """
    if keep != AttributeStrategy.GREATEST:
        player_seasons = player_seasons.filter(F.col("season") <= last)
    return replace(PLAYER_DIMENSION, keep=keep).backfill(
        build_season_observations(player_seasons), first, last
    )


def get_status_change_snapshots(player_seasons: DataFrame, last: int) -> DataFrame:
    """Return only the snapshots needed to build an SCD Type 2 history through season ``last``."""
    return PLAYER_DIMENSION.turning_points(
        build_season_observations(player_seasons), last
    )


def backfill_players(
    player_seasons: DataFrame,
    first: int,
    last: int,
    location: str,
    keep: AttributeStrategy = AttributeStrategy.GREATEST,
) -> DataFrame:
    """Backfill player snapshots for a range of seasons, overwriting those partitions.

    Player attributes default to their maximum known value. Use ``AttributeStrategy.FIRST`` to
    exactly match the result of incremental season-by-season loads.
    """
    snapshots = build_player_snapshots(player_seasons, first, last, keep)
    return PLAYERS.backfill(snapshots, location, first, last)


def load_season(player_seasons: DataFrame, season: int, location: str) -> DataFrame:
    """Add one season to the players table, from the stored snapshot before it."""
    previous_snapshot = PLAYERS.build_on(
        player_seasons.sparkSession, location, season - 1
    )
    snapshot = PLAYER_DIMENSION.advance(
        previous_snapshot, build_season_observations(player_seasons), season
    )
    return PLAYERS.replace_partitions(snapshot, location, [season])


def rebuild_class_history(
    spark: SparkSession, input_table: str, output_table: str
) -> DataFrame:
    """Overwrite ``output_table`` with the scoring class SCD built from ``input_table`` snapshots."""
    return catalog.overwrite_table(
        SCORING_CLASS_SCD.runs(spark.table(input_table)), output_table
    )


def backfill_player_history(
    snapshots: DataFrame, season: int, location: str
) -> DataFrame:
    """Write the SCD Type 2 history of scoring class and active status as of ``season``."""
    history = STATUS_SCD.as_of(snapshots, season)
    return PLAYERS_HISTORY.replace_partitions(history, location, [season])


def merge_player_history(snapshots: DataFrame, season: int, location: str) -> DataFrame:
    """Merge a season's snapshot with the previous SCD Type 2 history and write the result."""
    previous_history = PLAYERS_HISTORY.build_on(
        snapshots.sparkSession, location, season - 1
    )
    history = STATUS_SCD.advance(previous_history, snapshots, season)
    return PLAYERS_HISTORY.replace_partitions(history, location, [season])


def players_season_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the previous season, then incrementally load the latest player snapshot."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    location = PLAYERS.new_location(spark)
    backfill_players(
        seasons, LAST_SEASON - 1, LAST_SEASON - 1, location, AttributeStrategy.FIRST
    )
    return load_season(seasons, LAST_SEASON, location)


def players_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the player snapshots for all seasons in a single run."""
    seasons = read_raw(spark, data_dir, "player_seasons")
    return backfill_players(
        seasons, FIRST_SEASON, LAST_SEASON, PLAYERS.new_location(spark)
    )


def players_scd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the players table to the catalog and rebuild the scoring class SCD from it."""
    database = catalog.create_unique_database(spark, "players")
    catalog.overwrite_table(
        _build_snapshots_since(spark, data_dir, FIRST_SEASON), f"{database}.players"
    )
    return rebuild_class_history(
        spark, f"{database}.players", f"{database}.players_scd"
    )


def players_scd_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 player history as of the season before the latest."""
    snapshots = get_status_change_snapshots(
        read_raw(spark, data_dir, "player_seasons"), LAST_SEASON - 1
    )
    return backfill_player_history(
        snapshots, LAST_SEASON - 1, PLAYERS_HISTORY.new_location(spark)
    )


def players_scd_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the previous SCD Type 2 player history, then merge in the latest season."""
    location = PLAYERS_HISTORY.new_location(spark)
    previous_snapshots = get_status_change_snapshots(
        read_raw(spark, data_dir, "player_seasons"), LAST_SEASON - 1
    )
    backfill_player_history(previous_snapshots, LAST_SEASON - 1, location)
    latest_snapshot = _build_snapshots_since(spark, data_dir, LAST_SEASON)
    return merge_player_history(latest_snapshot, LAST_SEASON, location)


def player_lifecycle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player per season as new, continuing, retired, returned or still retired."""
    snapshots = _build_snapshots_since(spark, data_dir, FIRST_SEASON)
    activity = snapshots.select("player_name", "current_season", "is_active")
    return add_lifecycle_states(
        activity, PLAYER_DIMENSION.keys, PLAYER_DIMENSION.period, CAREER_STATES
    )


def players_history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest snapshot's history arrays into one row per player and season."""
    return unnest_history(
        _build_snapshots_since(spark, data_dir, LAST_SEASON),
        PLAYER_DIMENSION.keys,
        "seasons",
    )


def players_points_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's first and latest season with the latest-to-first points ratio."""
    return compute_points_growth(_build_snapshots_since(spark, data_dir, LAST_SEASON))


def compute_points_growth(snapshot: DataFrame) -> DataFrame:
    """Compare each player's first and latest season. Requires no shuffle on a stored snapshot."""
    seasons = F.col("seasons")
    first_stats = first_entry(seasons)
    latest_stats = latest_entry(seasons)
    return snapshot.select(
        "player_name",
        first_stats["season"].alias("first_season"),
        first_stats["pts"].alias("first_pts"),
        latest_stats["season"].alias("latest_season"),
        latest_stats["pts"].alias("latest_pts"),
        growth_ratio(seasons, "pts").alias("ratio_most_recent_to_first"),
        "scoring_class",
    )


def _build_snapshots_since(spark: SparkSession, data_dir: str, first: int) -> DataFrame:
    return build_player_snapshots(
        read_raw(spark, data_dir, "player_seasons"), first, LAST_SEASON
    )
