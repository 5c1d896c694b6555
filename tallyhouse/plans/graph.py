"""Load jobs and queries for the property graph of games, players and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import ratio_or_numerator
from tallyhouse.functions.text import to_string_map
from tallyhouse.operators.dedupe import deduplicate
from tallyhouse.operators.graph import (
    EDGE_KEY,
    SUBJECT,
    VERTEX_KEY,
    Entity,
    columns_as_properties,
    summarize_graph,
    join_subjects,
    to_edges,
    to_vertices,
    with_properties,
)
from tallyhouse.operators.joins import lookup_join, union_all, upsert
from tallyhouse.operators.pairs import estimate_pair_count, generate_pairs
from tallyhouse.operators.quality import (
    Audit,
    any_of,
    domain_violations,
    in_domain,
    key_violations,
    require_none,
    required,
)
from tallyhouse.operators.sizing import get_shuffle_partition_count, limit_task_size
from tallyhouse.plans.games import deduplicate_game_details, merge_duplicate_games
from tallyhouse.session import run_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.raw import read_raw, register_raw
from tallyhouse.sources.tables import Table
from tallyhouse.sources.versions import new_versions

VERTEX_TYPES = ("player", "team", "game")
PAIR_EDGE_TYPES = ("plays_against", "shares_team")
EDGE_TYPES = (*PAIR_EDGE_TYPES, "plays_in", "plays_on")
INVALID_GRAPH_MESSAGE = "The graph is invalid"

VERTICES = Table(
    "vertices", "identifier string, type string, properties string", ("type",)
)
EDGES = Table(
    "edges",
    """subject_identifier string, subject_type string, object_identifier string,
    object_type string, edge_type string, properties string""",
    ("edge_type",),
)

GAME = Entity("game", "game_id")
PLAYER = Entity("player", "player_id")
TEAM = Entity("team", "team_id")

# Schemas of the JSON properties for each vertex and edge type.
GAME_PROPERTIES = "pts_home double, pts_away double, winning_team bigint"
PLAYER_PROPERTIES = "player_name string, number_of_games bigint, total_points double, teams array<bigint>"
PLAYS_IN_PROPERTIES = (
    "start_position string, pts double, team_id bigint, team_abbreviation string"
)
PLAYS_ON_PROPERTIES = "num_games bigint"
PAIR_PROPERTIES = """subject_player_name string, object_player_name string, num_games bigint,
    subject_points double, object_points double"""

# Maps each team property to its home team source column in the games table.
TEAM_COLUMN_MAPPING = {
    "abbreviation": "home_abbreviation",
    "nickname": "home_nickname",
    "city": "home_city",
    "arena": "home_arena",
    "year_founded": "home_yearfounded",
}


def extract_teams(games: DataFrame) -> DataFrame:
    """Return one record per team, taken entirely from its home game with the lowest ID."""
    home_teams = games.filter(all_not_null("home_team_id")).select(
        F.col("home_team_id").alias("team_id"),
        F.bitwise_not("game_id").alias("earliness"),
        *[F.col(source).alias(name) for name, source in TEAM_COLUMN_MAPPING.items()],
    )
    return deduplicate(home_teams, ["team_id"], prefer=["earliness"]).drop("earliness")


def team_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per team with at least one home game."""
    return to_vertices(
        extract_teams(games), TEAM, columns_as_properties(*TEAM_COLUMN_MAPPING)
    )


def game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game. The winner defaults to the visitor unless a home win is recorded."""
    home_winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id"))
    properties = columns_as_properties("pts_home", "pts_away")
    properties["winning_team"] = home_winner.otherwise(F.col("visitor_team_id"))
    return to_vertices(merge_duplicate_games(games), GAME, properties)


def player_vertices(game_details: DataFrame) -> DataFrame:
    """Build one vertex per player with career totals over all input rows, including duplicates."""
    player_team_totals = (
        game_details.filter(all_not_null("player_id"))
        .groupBy("player_id", "player_name", "team_id")
        .agg(F.count("*").alias("rows"), F.sum("pts").alias("points"))
    )
    career_totals = player_team_totals.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.sum("rows").alias("number_of_games"),
        F.sum("points").alias("total_points"),
        F.sort_array(F.collect_set("team_id")).alias("teams"),
    )
    return to_vertices(
        career_totals, PLAYER, columns_as_properties(*career_totals.columns[1:])
    )


def player_game_edges(game_details: DataFrame) -> DataFrame:
    """Build one ``plays_in`` edge per player and game, including players who did not play."""
    stat_lines = deduplicate_game_details(
        game_details, "pts", "team_id", "team_abbreviation", "start_position"
    )
    properties = columns_as_properties(
        "start_position", "pts", "team_id", "team_abbreviation"
    )
    return to_edges(stat_lines, PLAYER, GAME, F.lit("plays_in"), properties)


def player_team_edges(game_details: DataFrame) -> DataFrame:
    """Build one ``plays_on`` edge from each player to each team they were listed for."""
    grouped = game_details.filter(all_not_null("player_id", "team_id")).groupBy(
        "player_id", "team_id"
    )
    game_counts = grouped.agg(F.count_distinct("game_id").alias("num_games"))
    return to_edges(
        game_counts, PLAYER, TEAM, F.lit("plays_on"), columns_as_properties("num_games")
    )


def player_pair_edges(game_details: DataFrame) -> DataFrame:
    """Build one edge per player pair and relation (teammates or opponents).

    The partition count scales with the estimated number of per-game pairs, so each task aggregates
    a bounded number of rows.
    """
    estimated_pairs = estimate_pair_count(game_details, "game_id", "player_id")
    num_partitions = get_shuffle_partition_count(
        game_details.sparkSession, estimated_pairs
    )
    stat_lines = deduplicate_game_details(
        game_details,
        "pts",
        "team_id",
        "team_abbreviation",
        "start_position",
        "player_name",
    ).drop("team_id", "start_position")
    same_team = F.col("subject.team_abbreviation") == F.col("object.team_abbreviation")
    aggregations = {
        "subject_player_name": F.max("subject_name"),
        "object_player_name": F.max("object_name"),
        "num_games": F.sum("games"),
        "subject_points": F.sum("subject_pts"),
        "object_points": F.sum("object_pts"),
    }
    # Group by name before taking the max name, so the first aggregation is purely numeric and can
    # use a hash aggregate instead of a sort aggregate.
    pairs = (
        generate_pairs(
            stat_lines,
            "game_id",
            "player_id",
            size_source=game_details,
            partitions=num_partitions,
        )
        .select(
            F.col("subject.player_id").alias("subject_id"),
            F.col("object.player_id").alias("object_id"),
            F.when(same_team, "shares_team")
            .otherwise("plays_against")
            .alias("relation"),
            F.col("subject.player_name").alias("subject_name"),
            F.col("object.player_name").alias("object_name"),
            F.col("subject.pts").alias("subject_pts"),
            F.col("object.pts").alias("object_pts"),
        )
        .repartition(num_partitions, "subject_id", "object_id")
        .groupBy("subject_id", "object_id", "relation", "subject_name", "object_name")
        .agg(
            F.count("*").alias("games"),
            F.sum("subject_pts").alias("subject_pts"),
            F.sum("object_pts").alias("object_pts"),
        )
        .groupBy("subject_id", "object_id", "relation")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    endpoints = Entity("player", "subject_id"), Entity("player", "object_id")
    return to_edges(
        pairs, *endpoints, F.col("relation"), columns_as_properties(*aggregations)
    )


def rebuild_team_vertices(
    spark: SparkSession, input_table: str, output_table: str
) -> DataFrame:
    """Overwrite a catalog table with team vertices from a games table, with properties as a map."""
    vertices = extract_teams(spark.table(input_table)).select(
        F.col("team_id").alias("identifier"),
        F.lit(TEAM.type).alias("type"),
        to_string_map(columns_as_properties(*TEAM_COLUMN_MAPPING)).alias("properties"),
    )
    return catalog.overwrite_table(vertices, output_table)


def load_game_vertices(games: DataFrame, location: str) -> DataFrame:
    """Overwrite the game partition of the vertices table."""
    return VERTICES.replace_partitions(game_vertices(games), location, [GAME.type])


def upsert_game_vertices(games: DataFrame, season: int, location: str) -> DataFrame:
    """Upsert one season's game vertices, leaving all other stored vertices unchanged."""
    season_game_ids = (
        games.filter(F.col("season") == season).select("game_id").distinct()
    )
    updates = game_vertices(
        lookup_join(games, season_game_ids, ["game_id"], "left_semi")
    )
    is_game = F.col("type") == GAME.type
    return VERTICES.merge(
        games.sparkSession,
        location,
        is_game,
        lambda stored: upsert(stored, updates, VERTEX_KEY),
    ).filter(is_game)


def load_player_vertices(game_details: DataFrame, location: str) -> DataFrame:
    """Overwrite the player partition of the vertices table."""
    return VERTICES.replace_partitions(
        player_vertices(game_details), location, [PLAYER.type]
    )


def load_player_game_edges(game_details: DataFrame, location: str) -> DataFrame:
    """Overwrite the player-to-game partition of the edges table."""
    return EDGES.replace_partitions(
        player_game_edges(game_details), location, ["plays_in"]
    )


def load_player_team_edges(game_details: DataFrame, location: str) -> DataFrame:
    """Overwrite the player-to-team partition of the edges table."""
    return EDGES.replace_partitions(
        player_team_edges(game_details), location, ["plays_on"]
    )


def load_player_pair_edges(game_details: DataFrame, location: str) -> DataFrame:
    """Overwrite the teammate and opponent partitions of the edges table."""
    return EDGES.replace_partitions(
        player_pair_edges(game_details), location, PAIR_EDGE_TYPES
    )


def build_graph(
    games: DataFrame,
    game_details: DataFrame,
    vertices_location: str,
    edges_location: str,
) -> DataFrame:
    """Rebuild the entire graph and return vertex and edge counts by type.

    Each table is written once, to a staging version. Null keys and undeclared types are counted
    during the write; only the duplicate key check rereads the staged keys. Both tables are
    committed atomically, so an interruption cannot leave new edges with old vertices. Every step
    is partitioned by row count, so task size stays bounded as the graph grows.

    Raises:
        DataQualityError: if the new graph is invalid. The stored graph is left unchanged.
    """
    spark = games.sparkSession
    vertex_dfs = (
        game_vertices(games),
        team_vertices(games),
        player_vertices(game_details),
    )
    vertices = union_all(vertex_dfs)
    edges = union_all(
        [player_game_edges(game_details), player_pair_edges(game_details)]
    )
    vertex_audit = Audit(
        any_of("bad vertex key", map(required, VERTEX_KEY)),
        in_domain("type", VERTEX_TYPES, "undeclared vertex type"),
    )
    edge_audit = Audit(
        any_of("bad edge key", map(required, EDGE_KEY)),
        in_domain("edge_type", EDGE_TYPES, "undeclared edge type"),
    )
    with new_versions(spark, vertices_location, edges_location) as (
        vertex_staging,
        edge_staging,
    ):
        with limit_task_size(spark, game_details.count()):
            staged = run_concurrently(
                spark,
                lambda: VERTICES.write(vertex_audit.watch(vertices), vertex_staging),
                lambda: EDGES.write(edge_audit.watch(edges), edge_staging),
            )
        for audit in vertex_audit, edge_audit:
            audit.require_none(INVALID_GRAPH_MESSAGE)
        total_rows = vertex_audit.row_count + edge_audit.row_count
        with limit_task_size(spark, total_rows):
            _require_valid(_find_key_violations(*staged))
    stored = VERTICES.read(spark, vertices_location), EDGES.read(spark, edges_location)
    # Materialize the report here so the task size limits apply. It has one row per declared type.
    with limit_task_size(spark, total_rows):
        report = summarize_graph(*stored)
        return spark.createDataFrame(report.toArrow(), report.schema)


def validate_graph(vertices: DataFrame, edges: DataFrame) -> None:
    """Raise ``DataQualityError`` on a null or duplicate key or an undeclared type."""
    type_violations = {
        "undeclared vertex type": domain_violations(vertices, {"type": VERTEX_TYPES}),
        "undeclared edge type": domain_violations(edges, {"edge_type": EDGE_TYPES}),
    }
    _require_valid(_find_key_violations(vertices, edges) | type_violations)


def max_points_by_name(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum ``plays_in`` points per player name, merging players who share a name."""
    game_edges = with_properties(
        edges.filter(F.col("edge_type") == "plays_in"), "pts double"
    )
    max_points = game_edges.groupBy(*SUBJECT).agg(F.max("pts").alias("pts"))
    with_names = join_subjects(
        max_points, with_properties(vertices, "player_name string")
    )
    return with_names.groupBy("player_name").agg(
        F.floor(F.max("pts")).alias("max_points")
    )


def compare_with_neighbors(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each player-to-player edge's metrics with its subject's career games per point."""
    pairs = edges.filter(F.col("object_type") == PLAYER.type)
    pairs = with_properties(pairs, "subject_points double, num_games bigint")
    games_per_point = ratio_or_numerator(
        F.col("number_of_games"), F.col("total_points")
    )
    return join_subjects(pairs, with_properties(vertices, PLAYER_PROPERTIES)).select(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        "player_name",
        games_per_point.alias("games_per_point"),
        "subject_points",
        "num_games",
    )


def team_vertex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored team vertices, with their map of properties spread into columns."""
    database = catalog.create_unique_database(spark, "graph")
    games_table = register_raw(spark, data_dir, "games", database)
    stored = rebuild_team_vertices(spark, games_table, f"{database}.team_vertex")
    properties = [F.col("properties")[name].alias(name) for name in TEAM_COLUMN_MAPPING]
    return stored.select(*VERTEX_KEY, *properties)


def game_vertices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load game vertices and return them with both scores and the winner."""
    stored = load_game_vertices(
        read_raw(spark, data_dir, "games"), VERTICES.new_location(spark)
    )
    return with_properties(stored, GAME_PROPERTIES)


def player_vertices_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load player vertices and return them with career totals and teams."""
    stored = load_player_vertices(
        _read_game_details(spark, data_dir), VERTICES.new_location(spark)
    )
    return with_properties(stored, PLAYER_PROPERTIES)


def player_game_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load player-to-game edges and return them with position, points and team."""
    stored = load_player_game_edges(
        _read_game_details(spark, data_dir), EDGES.new_location(spark)
    )
    return with_properties(stored, PLAYS_IN_PROPERTIES)


def player_team_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load player-to-team edges and return them with game counts."""
    stored = load_player_team_edges(
        _read_game_details(spark, data_dir), EDGES.new_location(spark)
    )
    return with_properties(stored, PLAYS_ON_PROPERTIES)


def player_pair_edges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load player-to-player edges and return them with game counts and each player's points."""
    stored = load_player_pair_edges(
        _read_game_details(spark, data_dir), EDGES.new_location(spark)
    )
    return with_properties(stored, PAIR_PROPERTIES)


def property_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entire graph and return the stored vertex and edge counts by type."""
    locations = VERTICES.new_location(spark), EDGES.new_location(spark)
    return build_graph(
        read_raw(spark, data_dir, "games"),
        _read_game_details(spark, data_dir),
        *locations,
    )


def graph_max_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the graph for the maximum single-game points per player name."""
    details = _read_game_details(spark, data_dir)
    return max_points_by_name(player_vertices(details), player_game_edges(details))


def graph_player_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's career scoring to their scoring with or against each other player."""
    details = _read_game_details(spark, data_dir)
    return compare_with_neighbors(player_vertices(details), player_pair_edges(details))


def _find_key_violations(vertices: DataFrame, edges: DataFrame) -> dict[str, DataFrame]:
    return {
        "bad vertex key": key_violations(vertices, VERTEX_KEY),
        "bad edge key": key_violations(edges, EDGE_KEY),
    }


def _require_valid(violations_by_check: dict[str, DataFrame]) -> None:
    violations = union_all(
        df.select(
            F.lit(name).alias("problem"), F.to_json(F.struct("*")).alias("details")
        )
        for name, df in violations_by_check.items()
    )
    require_none(violations, INVALID_GRAPH_MESSAGE)


def _read_game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "game_details")
