"""Box score reports: totals, leaderboards, rolling wins and streaks.

A *stat line* is one player's row in one game. The raw data contains duplicate and corrected stat
lines as well as duplicate games, so every report deduplicates its inputs first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import total
from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.operators.grouping import LEVEL_COLUMN, aggregate_grouping_sets
from tallyhouse.operators.joins import single_pass_join
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.sequences import max_rolling_sum, longest_streak
from tallyhouse.plans.players import STATUS_SCD, get_status_change_snapshots
from tallyhouse.sources.raw import read_raw

PLAYER_GAME_KEY = ("game_id", "player_id")
GAME_ORDER = ("game_date_est", "game_id")
TOTALS_KEY = ("player_id", "team_id", "season")
TOTALS_LEVELS = {
    "player_team": ("player_id", "team_id"),
    "player_season": ("player_id", "season"),
    "team": ("team_id",),
}
NO_PRIOR_CLASS = "unknown"

# Sentinel end season, so that the player history extends to the season of any game.
MAX_SEASON = 2**31 - 1


def deduplicate_game_details(game_details: DataFrame, *columns: str) -> DataFrame:
    """Select the key and ``columns``, keeping the greatest row per non-null game and player."""
    valid_details = game_details.filter(all_not_null(*PLAYER_GAME_KEY))
    return deduplicate(
        valid_details.select(*PLAYER_GAME_KEY, *columns), PLAYER_GAME_KEY
    )


def merge_duplicate_games(games: DataFrame) -> DataFrame:
    """Merge each game's rows by taking the maximum of each column, and add ``winner`` if known."""
    columns = [
        "game_date_est",
        "season",
        "home_team_id",
        "visitor_team_id",
        "home_team_wins",
    ]
    merged = games.groupBy("game_id").agg(
        *[F.max(name).alias(name) for name in [*columns, "pts_home", "pts_away"]]
    )
    home_wins = F.col("home_team_wins")
    winner = F.when(home_wins == 1, F.col("home_team_id"))
    return merged.withColumn(
        "winner", winner.when(home_wins == 0, F.col("visitor_team_id"))
    )


def aggregate_game_totals(game_details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate points, games and wins by player and team, by player and season, and by team.

    A player has one stat line per game, but a team has many. The team level is therefore
    pre-aggregated by game, which counts distinct games without a distinct aggregate.
    """
    stat_lines = _join_games(
        deduplicate_game_details(game_details, "pts", "team_id"), games
    )
    partial_totals = aggregate_grouping_sets(
        stat_lines.withColumn("won", F.col("team_id") == F.col("winner")),
        {**TOTALS_LEVELS, "team": ("team_id", "game_id")},
        F.sum("pts").alias("points"),
        F.count("*").alias("lines"),
        F.count_if("won").alias("wins"),
    )
    team_count_cap = F.when(F.col(LEVEL_COLUMN) == "team", 1)
    return partial_totals.groupBy(LEVEL_COLUMN, *TOTALS_KEY).agg(
        total("points").alias("total_points"),
        F.sum(F.least("lines", team_count_cap)).alias("num_games"),
        F.sum(F.least("wins", team_count_cap)).alias("num_wins"),
    )


def rank_leaders(totals: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` per :func:`aggregate_game_totals` level: players by points, teams by wins."""
    level = F.col(LEVEL_COLUMN)
    key_checks = [
        F.when(level == name, all_not_null(*keys))
        for name, keys in TOTALS_LEVELS.items()
    ]
    score = F.when(level == "team", F.col("num_wins")).otherwise(F.col("total_points"))
    scored = totals.filter(F.coalesce(*key_checks)).select(
        LEVEL_COLUMN, *TOTALS_KEY, score.alias("score")
    )
    return top_k_per_group(scored, [LEVEL_COLUMN], "score", TOTALS_KEY, k)


def max_rolling_team_wins(
    game_details: DataFrame, games: DataFrame, length: int = 90
) -> DataFrame:
    """Return each team's maximum wins in ``length`` consecutive games and the date first reached."""
    team_games = game_details.filter(all_not_null("team_id", "game_id")).select(
        "team_id", "game_id"
    )
    dated_games = _join_games(team_games.distinct(), games).filter(
        all_not_null("game_date_est")
    )
    win_flag = F.col("winner").eqNullSafe(F.col("team_id")).cast("int")
    return max_rolling_sum(
        dated_games, ["team_id"], GAME_ORDER, win_flag, length
    ).select(
        "team_id",
        F.col("num_rows").alias("num_games"),
        F.col("best_total").alias("most_wins"),
        F.col("game_date_est").alias("end_date"),
    )


def longest_scoring_streaks(
    game_details: DataFrame, games: DataFrame, threshold: float = 10
) -> DataFrame:
    """Return each player's longest streak of games with more than ``threshold`` points."""
    stat_lines = _join_games(deduplicate_game_details(game_details, "pts"), games)
    dated_stat_lines = stat_lines.filter(all_not_null("game_date_est"))
    streaks = longest_streak(
        dated_stat_lines, ["player_id"], GAME_ORDER, F.col("pts") > threshold
    )
    return streaks.withColumnRenamed("num_rows", "num_games")


def points_by_prior_class(
    game_details: DataFrame, games: DataFrame, player_history: DataFrame
) -> DataFrame:
    """Aggregate each season's points by players' prior-season scoring class and active status."""
    stat_lines = _join_games(
        deduplicate_game_details(game_details, "pts", "player_name"), games
    )
    valid_stat_lines = stat_lines.filter(all_not_null("season", "pts"))
    player_totals = valid_stat_lines.groupBy("player_name", "season").agg(
        F.count("*").alias("lines"), F.sum("pts").alias("points")
    )
    enriched = STATUS_SCD.join_at(
        player_totals, player_history, F.col("season").cast("bigint") - 1
    )
    by_class = enriched.groupBy(
        "season",
        F.coalesce("scoring_class", F.lit(NO_PRIOR_CLASS)).alias("prior_class"),
        F.coalesce("is_active", F.lit(False)).alias("was_active"),
    )
    totals = by_class.agg(
        F.sum("lines").alias("num_lines"), F.sum("points").alias("total_points")
    )
    return totals.withColumn("avg_points", F.col("total_points") / F.col("num_lines"))


def game_details_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by game and player, keeping the full row with the most points."""
    return deduplicate(
        read_raw(spark, data_dir, "game_details"), PLAYER_GAME_KEY, prefer=["pts"]
    )


def game_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points, games and wins at three grains in one table."""
    return aggregate_game_totals(*_read_inputs(spark, data_dir))


def game_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten single-team scorers, single-season scorers and teams by wins."""
    return rank_leaders(aggregate_game_totals(*_read_inputs(spark, data_dir)))


def team_best_90_game_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's maximum wins in a rolling 90-game window."""
    return max_rolling_team_wins(*_read_inputs(spark, data_dir))


def player_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest streak of games with more than 10 points."""
    return longest_scoring_streaks(*_read_inputs(spark, data_dir))


def points_by_prior_scoring_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate season points by prior-season scoring class using the SCD Type 2 player history."""
    snapshots = get_status_change_snapshots(
        read_raw(spark, data_dir, "player_seasons"), MAX_SEASON
    )
    return points_by_prior_class(
        *_read_inputs(spark, data_dir), STATUS_SCD.runs(snapshots)
    )


def _join_games(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Join ``rows`` to the deduplicated games to add the game date, season and winner."""
    results = merge_duplicate_games(games).select(
        "game_id", "game_date_est", "season", "winner"
    )
    return single_pass_join(rows, results, ["game_id"])


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "game_details"), read_raw(spark, data_dir, "games")
