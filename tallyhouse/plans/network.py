"""Graph analytics on players with shared games: components, shortest paths and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.centrality import count_neighbors, page_rank
from tallyhouse.operators.network import connected_components, shortest_path_lengths
from tallyhouse.plans.games import deduplicate_game_details
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_raw
from tallyhouse.workspace import temporary


def find_teammate_components(game_details: DataFrame) -> DataFrame:
    """Find the teammate graph's connected components, each labeled by its smallest player ID."""
    details = deduplicate_game_details(
        game_details, "pts", "team_id", "team_abbreviation"
    )
    # A player with a null team gets a singleton group, and so has no teammates in that game.
    singleton_id = F.when(F.col("team_abbreviation").isNull(), F.col("player_id"))
    team_key = F.struct("game_id", "team_abbreviation", singleton_id.alias("loner"))
    memberships = details.select(
        team_key.alias("group"), F.col("player_id").alias("member")
    )
    with temporary(memberships, "sides") as materialized:
        return connected_components(materialized).withColumnRenamed(
            "member", "player_id"
        )


def compute_degrees_of_separation(
    game_details: DataFrame, source_id: int | None = None
) -> DataFrame:
    """Compute each player's hop count from a source player, using shared games as edges.

    The source defaults to the player with the most games.
    """
    with temporary(_get_game_appearances(game_details), "appearances") as appearances:
        source = F.lit(
            _find_player_with_most_games(appearances)
            if source_id is None
            else source_id
        ).cast("bigint")
        hops = shortest_path_lengths(
            appearances, appearances.filter(F.col("member") == source)
        )
    return hops.select(
        F.col("member").alias("player_id"), source.alias("source_id"), "hops"
    )


def centrality(game_details: DataFrame) -> DataFrame:
    """Compute player degree (teammates and opponents) and PageRank weighted by shared games."""
    with temporary(_get_game_appearances(game_details), "appearances") as appearances:
        neighbor_counts, scores = run_concurrently(
            game_details.sparkSession,
            lambda: count_neighbors(appearances),
            lambda: page_rank(appearances),
        )
    return neighbor_counts.join(scores, "member").withColumnRenamed(
        "member", "player_id"
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the teammate graph."""
    return find_teammate_components(read_raw(spark, data_dir, "game_details"))


def player_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's degrees of separation from the player with the most games."""
    return compute_degrees_of_separation(read_raw(spark, data_dir, "game_details"))


def player_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's centrality in the graph of teammates and opponents."""
    return centrality(read_raw(spark, data_dir, "game_details"))


def _get_game_appearances(game_details: DataFrame) -> DataFrame:
    return deduplicate_game_details(game_details).toDF("group", "member")


def _find_player_with_most_games(appearances: DataFrame) -> int | None:
    """Return the player ID with the most games (smallest on ties), or None if there are none."""
    top_player = (
        appearances.groupBy("member").count().orderBy(F.desc("count"), "member").first()
    )
    return None if top_player is None else top_player["member"]
