"""Schemas and readers for the warehouse's raw source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import qualify_path

RAW_SCHEMAS = {
    "web_events": """
        url string, referrer string, user_id bigint, device_id bigint, host string,
        event_time timestamp_ntz""",
    "devices": """
        device_id bigint,
        browser_type string, browser_version_major bigint, browser_version_minor bigint,
        browser_version_patch bigint,
        device_type string, device_version_major bigint, device_version_minor bigint,
        device_version_patch bigint,
        os_type string, os_version_major bigint, os_version_minor bigint,
        os_version_patch bigint""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
    "traffic_messages": "message_id bigint, arrived_at timestamp_ntz, payload string",
    "ip_ranges": """
        ip_from bigint, ip_to bigint, country_code string, region_name string, city_name string""",
    "player_seasons": """
        player_name string, age int, height string, weight int, college string, country string,
        draft_year string, draft_round string, draft_number string, gp double, pts double,
        reb double, ast double, netrtg double, oreb_pct double, dreb_pct double, usg_pct double,
        ts_pct double, ast_pct double, season int""",
    "games": """
        game_id bigint, game_date_est date, game_status_text string, home_team_id bigint,
        visitor_team_id bigint, season int,
        team_id_home bigint, pts_home double, fg_pct_home double, ft_pct_home double,
        fg3_pct_home double, ast_home double, reb_home double,
        team_id_away bigint, pts_away double, fg_pct_away double, ft_pct_away double,
        fg3_pct_away double, ast_away double, reb_away double,
        home_team_wins int, home_abbreviation string, home_nickname string, home_city string,
        home_arena string, home_yearfounded int""",
    "game_details": """
        game_id bigint, team_id bigint, team_abbreviation string, team_city string,
        player_id bigint, player_name string, nickname string, start_position string,
        remark string, min_played string, fgm double, fga double, fg_pct double, fg3m double,
        fg3a double, fg3_pct double, ftm double, fta double, ft_pct double, oreb double,
        dreb double, reb double, ast double, stl double, blk double, turnovers double, pf double,
        pts double, plus_minus double""",
    "actor_films": """
        actor string, actorid string, film string, film_year int, votes int, rating double,
        filmid string""",
    "online_matches": """
        match_id string, mapid string, is_team_game boolean, playlist_id string,
        completion_date timestamp_ntz""",
    "match_details": """
        match_id string, player_gamertag string, player_total_kills int, player_total_deaths int""",
    "match_medals": "match_id string, player_gamertag string, medal_id string, medal_count int",
    "match_catalog": "entry_id string, kind string, entry_name string, description string",
    "payments": """
        payment_id bigint, user_id bigint, paid_at timestamp_ntz, product string,
        amount_cents bigint""",
    "costs": """
        cost_id bigint, user_id bigint, incurred_on date, category string, amount_cents bigint""",
}


def get_raw_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name``, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(get_raw_path(data_dir, name))


def register_raw(spark: SparkSession, data_dir: str, name: str, database: str) -> str:
    """Register a raw table as an external catalog table and return its qualified name."""
    qualified_name = f"{database}.{name}"
    location = qualify_path(spark, get_raw_path(data_dir, name))
    spark.catalog.createTable(
        qualified_name, location, "parquet", StructType.fromDDL(RAW_SCHEMAS[name])
    )
    return qualified_name
