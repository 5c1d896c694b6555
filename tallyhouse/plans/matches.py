"""Online game match analytics: bucketed tables, the star join, rankings and the dashboard."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.days import is_on_day
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import total
from tallyhouse.operators.bucket_joins import (
    MAX_HOT_KEYS,
    bucket_join,
    find_hot_keys,
    null_safe_isin,
)
from tallyhouse.operators.grouping import (
    LEVEL_COLUMN,
    OVERALL_LABEL,
    aggregate_grouping_sets,
)
from tallyhouse.operators.joins import dimension_join, lookup_join, single_pass_join
from tallyhouse.operators.layout import compare_layouts, flag_smallest
from tallyhouse.operators.ranking import top_k
from tallyhouse.session import run_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import generate_scratch_path, temporary

MATCH_BUCKETS = 16
BUSIEST_DAY = date(2016, 1, 1)
FEATURED_MEDAL = "Killing Spree"
SMALL_MATCH_MAX_ROWS = 64

STAR_TABLES = ("matches", "match_details", "match_medals")
MATCH_DETAIL_COLUMNS = (
    "match_id",
    "player_gamertag",
    "player_total_kills",
    "player_total_deaths",
)
MATCH_COLUMNS = ("is_team_game", "playlist_id", "completion_date")
SORT_ORDERS = {
    "player": ("player_gamertag",),
    "playlist": ("playlist_id",),
    "map": ("mapid",),
    "playlist_map": ("playlist_id", "mapid"),
}

MATCH_DASHBOARD = Table(
    "match_dashboard",
    """aggregation_level string, group_value string, num_matches bigint, num_players bigint,
    total_kills bigint, total_deaths bigint, total_medals bigint""",
)


def store_match_tables(
    online_matches: DataFrame,
    match_details: DataFrame,
    database: str,
    match_medals: DataFrame | None = None,
    buckets: int = MATCH_BUCKETS,
    by_month: bool = False,
) -> None:
    """Overwrite the match, detail and medal catalog tables, co-bucketed by ``match_id``.

    If any write fails, no table is replaced. With ``by_month``, matches are also partitioned by
    completion month.
    """
    spark = online_matches.sparkSession
    catalog.create_database(spark, database)

    def build_table(
        rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> catalog.TableContents:
        return catalog.bucketed(
            rows, f"{database}.{name}", "match_id", buckets, partition_by
        )

    matches = online_matches.withColumn(
        "completion_month", F.trunc("completion_date", "month")
    )
    tables = [
        build_table(matches, "matches", ["completion_month"] if by_month else []),
        build_table(match_details, "match_details"),
    ]
    if match_medals is not None:
        tables.append(build_table(match_medals, "match_medals"))
    catalog.replace_tables(spark, *tables)


def append_match_delivery(
    online_matches: DataFrame,
    match_details: DataFrame,
    load_no: int,
    matches_table: str,
    details_table: str,
    buckets: int | None = None,
) -> DataFrame:
    """Append a numbered batch of matches and match details to their bucketed catalog tables.

    Missing tables are created. Loads are idempotent, even when retried after a failure that left
    only one table written. A detail row may arrive in a different load from its match.

    Args:
        buckets: the required bucket count. By default, existing tables keep their current count,
            so loads still work after ``rebucket_tables``, and new tables use ``MATCH_BUCKETS``.

    Returns:
        The ``control_totals`` after this load.
    """

    def append(rows: DataFrame, name: str) -> None:
        current_buckets = (
            catalog.get_table_layout(spark, name).buckets
            if catalog.has_table(spark, name)
            else None
        )
        catalog.append_bucketed(
            rows, name, "match_id", buckets or current_buckets or MATCH_BUCKETS, load_no
        )

    spark = online_matches.sparkSession
    run_concurrently(
        spark,
        partial(append, online_matches, matches_table),
        partial(append, match_details, details_table),
    )
    return control_totals(spark, load_no, matches_table, details_table)


def control_totals(
    spark: SparkSession, load_no: int, matches_table: str, details_table: str
) -> DataFrame:
    """Count matches, detail rows, players, kills and deaths per playlist through ``load_no``.

    Detail rows whose match was not loaded by then are grouped under a null playlist.
    """
    is_loaded = F.col(catalog.LOAD_COLUMN) <= load_no
    matches = (
        spark.table(matches_table).filter(is_loaded).select("match_id", "playlist_id")
    )
    details = bucket_join(details_table, matches, "match_id", "left").filter(is_loaded)
    combined = details.unionByName(
        matches.withColumn("is_match", F.lit(True)), allowMissingColumns=True
    )
    return combined.groupBy(
        F.lit(load_no).alias(catalog.LOAD_COLUMN), "playlist_id"
    ).agg(
        F.count("is_match").alias("num_matches"),
        F.count_if(F.isnull("is_match")).alias("num_lines"),
        F.count_distinct("player_gamertag").alias("num_players"),
        total("player_total_kills").alias("total_kills"),
        total("player_total_deaths").alias("total_deaths"),
    )


def match_lines(
    spark: SparkSession, database: str, day: date | None = None
) -> DataFrame:
    """Join stored match details to their matches, using a bucketed join except for hot keys.

    If ``day`` is given and matches are partitioned by month, only that month's partition is read.
    """
    matches = spark.table(f"{database}.matches").drop(catalog.LOAD_COLUMN)
    if day is not None:
        matches = matches.filter(is_on_day("completion_date", day))
        if "completion_month" in matches.columns:
            matches = matches.filter(F.col("completion_month") == day.replace(day=1))
    return bucket_join(f"{database}.match_details", matches, "match_id")


def match_star(match_catalog: DataFrame, database: str) -> DataFrame:
    """Join stored match details to matches and medals, and add map and medal names.

    Each detail row appears once per medal won, or once with null medal columns if it has none.

    The three tables use a bucketed join with no shuffle. Skewed matches instead use a shuffle join
    of medals to details on the full key (match and player), which spreads even a single match
    across tasks. If too many matches are skewed, all of them use the shuffle join.
    """
    spark = match_catalog.sparkSession
    tables = [
        spark.table(f"{database}.{name}").drop(catalog.LOAD_COLUMN)
        for name in STAR_TABLES
    ]
    skewed_ids = _find_skewed_matches(spark, database)
    if skewed_ids:
        is_skewed = null_safe_isin("match_id", skewed_ids)
        star = _bucketed_star_join(*(table.filter(~is_skewed) for table in tables))
        star = star.unionByName(
            _shuffle_star_join(*(table.filter(is_skewed) for table in tables))
        )
    else:
        star = (
            _shuffle_star_join(*tables)
            if skewed_ids is None
            else _bucketed_star_join(*tables)
        )
    star = with_catalog_names(star, match_catalog, "map", "mapid")
    return with_catalog_names(star, match_catalog, "medal", "medal_id").select(
        "match_id",
        "player_gamertag",
        "medal_id",
        "playlist_id",
        "mapid",
        "map_name",
        "completion_date",
        "player_total_kills",
        "player_total_deaths",
        "medal_name",
        "medal_count",
    )


def with_catalog_names(
    rows: DataFrame, match_catalog: DataFrame, kind: str, id_column: str
) -> DataFrame:
    """Add ``map_name`` or ``medal_name`` from the match catalog, with null for unmatched IDs."""
    entries = match_catalog.filter(F.col("kind") == kind)
    names = entries.select("entry_id", "entry_name").toDF(id_column, f"{kind}_name")
    return dimension_join(rows, names, [id_column], "left")


def rank_players_by_kills(match_details: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` players by average kills per match, ignoring rows with null kills."""
    by_player = match_details.filter(all_not_null("player_total_kills")).groupBy(
        "player_gamertag"
    )
    kills = by_player.agg(
        F.count("*").alias("num_matches"),
        F.sum("player_total_kills").alias("total_kills"),
    )
    averages = kills.withColumn(
        "avg_kills", F.col("total_kills") / F.col("num_matches")
    )
    return top_k(averages, "avg_kills", ["player_gamertag"], k)


def rank_by_matches(online_matches: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` non-null values of ``column`` with the most matches."""
    groups = online_matches.filter(all_not_null(column)).groupBy(column)
    return top_k(
        groups.agg(F.count("*").alias("num_matches")), "num_matches", [column], k
    )


def rank_maps_for_medal(
    match_medals: DataFrame,
    online_matches: DataFrame,
    match_catalog: DataFrame,
    medal_name: str,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` maps by ``medal_name`` awards, across all medal IDs with that name."""
    named_medals = with_catalog_names(match_medals, match_catalog, "medal", "medal_id")
    by_match = named_medals.filter(F.col("medal_name") == medal_name).groupBy(
        "match_id"
    )
    medal_counts = by_match.agg(total("medal_count").alias("medals"))
    by_map = medal_counts.join(
        online_matches.filter(all_not_null("mapid")), "match_id"
    ).groupBy("mapid")
    ranking = top_k(
        by_map.agg(F.sum("medals").alias("num_medals")), "num_medals", ["mapid"], k
    )
    return _with_map_names(ranking, match_catalog, "num_medals")


def compare_match_layouts(
    online_matches: DataFrame, match_details: DataFrame, location: str
) -> DataFrame:
    """Write the totals per player, playlist and map in four sort orders, and flag the smallest."""
    match_dims = online_matches.select("match_id", "playlist_id", "mapid")
    details = single_pass_join(match_details, match_dims, ["match_id"])
    totals = details.groupBy("player_gamertag", "playlist_id", "mapid").agg(
        F.count("*").alias("num_matches"),
        F.sum("player_total_kills").alias("kills"),
        F.sum("player_total_deaths").alias("deaths"),
    )
    with temporary(totals, "match_totals") as materialized:
        layouts = {
            name: materialized.sortWithinPartitions(*cols)
            for name, cols in SORT_ORDERS.items()
        }
        report = compare_layouts(layouts, location, total("kills").alias("total_kills"))
    return flag_smallest(report)


def build_match_dashboard(
    online_matches: DataFrame,
    match_details: DataFrame,
    match_medals: DataFrame,
    location: str,
) -> DataFrame:
    """Overwrite the table of matches, players, kills, deaths and medals by day, playlist and map.

    Match-level and player-level facts are unioned rather than joined to avoid join fan-out.
    """
    match_dims = online_matches.select(
        "match_id",
        F.to_date("completion_date").cast("string").alias("day"),
        "playlist_id",
        "mapid",
    )
    medals = match_medals.groupBy("match_id").agg(F.sum("medal_count").alias("medals"))
    matches = match_dims.join(medals, "match_id", "left").withColumn(
        "matches", F.lit(1)
    )
    details = single_pass_join(match_details, match_dims, ["match_id"])
    totals = aggregate_grouping_sets(
        matches.unionByName(details, allowMissingColumns=True),
        {"day": ["day"], "playlist": ["playlist_id"], "map": ["mapid"], "overall": []},
        total("matches").alias("num_matches"),
        F.count_distinct("player_gamertag").alias("num_players"),
        total("player_total_kills").alias("total_kills"),
        total("player_total_deaths").alias("total_deaths"),
        total("medals").alias("total_medals"),
    )
    value = F.coalesce(
        "day",
        "playlist_id",
        "mapid",
        F.when(F.col(LEVEL_COLUMN) == "overall", OVERALL_LABEL),
    )
    return MATCH_DASHBOARD.replace(totals.withColumn("group_value", value), location)


def match_bucketed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join match details to their matches using a shuffle-free bucketed join."""
    database = catalog.create_unique_database(spark, "matches")
    store_match_tables(
        *_read(spark, data_dir, "online_matches", "match_details"), database
    )
    return match_lines(spark, database).select(*MATCH_DETAIL_COLUMNS, *MATCH_COLUMNS)


def match_day_join(
    spark: SparkSession, data_dir: str, day: date = BUSIEST_DAY
) -> DataFrame:
    """Return one day's match details, using a bucketed matches table partitioned by month."""
    database = catalog.create_unique_database(spark, "matches")
    matches, details = _read(spark, data_dir, "online_matches", "match_details")
    store_match_tables(matches, details, database, by_month=True)
    ds = F.lit(day.isoformat()).alias("ds")
    return match_lines(spark, database, day).select(
        *MATCH_DETAIL_COLUMNS, *MATCH_COLUMNS, ds
    )


def match_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize matches, match details and medals into one table with map and medal names."""
    database = catalog.create_unique_database(spark, "matches")
    matches, details = _read(spark, data_dir, "online_matches", "match_details")
    store_match_tables(
        matches, details, database, read_raw(spark, data_dir, "match_medals")
    )
    return match_star(read_raw(spark, data_dir, "match_catalog"), database)


def match_aggregate_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the totals per player, playlist and map in four sort orders."""
    inputs = _read(spark, data_dir, "online_matches", "match_details")
    return compare_match_layouts(*inputs, generate_scratch_path(spark, "match_layouts"))


def match_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table of matches by day, playlist and map, and overall."""
    inputs = _read(spark, data_dir, "online_matches", "match_details", "match_medals")
    return build_match_dashboard(*inputs, MATCH_DASHBOARD.new_location(spark))


def top_players_by_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players with the most kills per match."""
    return rank_players_by_kills(read_raw(spark, data_dir, "match_details"))


def top_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten playlists with the most matches."""
    return rank_by_matches(read_raw(spark, data_dir, "online_matches"), "playlist_id")


def top_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten maps with the most matches."""
    matches, names = _read(spark, data_dir, "online_matches", "match_catalog")
    return _with_map_names(rank_by_matches(matches, "mapid"), names, "num_matches")


def top_maps_for_medal(
    spark: SparkSession, data_dir: str, medal: str = FEATURED_MEDAL
) -> DataFrame:
    """Return the ten maps on which a medal (Killing Spree by default) was awarded most often."""
    inputs = _read(spark, data_dir, "match_medals", "online_matches", "match_catalog")
    return rank_maps_for_medal(*inputs, medal)


def _find_skewed_matches(spark: SparkSession, database: str) -> list[str] | None:
    """Return match IDs that are hot keys or have many detail rows, or None if too many qualify."""
    details_table = f"{database}.match_details"
    medals_table = f"{database}.match_medals"
    hot_keys_by_table = [
        find_hot_keys(spark, table, "match_id")
        for table in (details_table, medals_table)
    ]
    if None in hot_keys_by_table:
        return None
    hot_keys = list(dict.fromkeys(chain(*hot_keys_by_table)))
    row_counts = (
        spark.table(details_table)
        .filter(~null_safe_isin("match_id", hot_keys))
        .groupBy("match_id")
        .count()
    )
    oversized = row_counts.filter(F.col("count") > SMALL_MATCH_MAX_ROWS).take(
        MAX_HOT_KEYS + 1
    )
    return (
        None
        if len(oversized) > MAX_HOT_KEYS
        else [*hot_keys, *(row.match_id for row in oversized)]
    )


def _bucketed_star_join(
    matches: DataFrame, details: DataFrame, medals: DataFrame
) -> DataFrame:
    medals = medals.withColumnsRenamed(
        {"match_id": "won_in", "player_gamertag": "winner"}
    )
    # Use BETWEEN so the player is not treated as an equi-join key, which would force a shuffle.
    join_condition = F.expr(
        "match_id = won_in AND player_gamertag BETWEEN winner AND winner"
    )
    joined = details.join(matches.hint("merge"), "match_id")
    return joined.join(medals, join_condition, "left").drop("won_in", "winner")


def _shuffle_star_join(
    matches: DataFrame, details: DataFrame, medals: DataFrame
) -> DataFrame:
    joined = lookup_join(details, matches, ["match_id"])
    return joined.join(medals, ["match_id", "player_gamertag"], "left")


def _with_map_names(
    ranking: DataFrame, match_catalog: DataFrame, score_column: str
) -> DataFrame:
    enriched = with_catalog_names(ranking, match_catalog, "map", "mapid")
    return enriched.select("place", "mapid", "map_name", score_column)


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, data_dir, name) for name in names]
