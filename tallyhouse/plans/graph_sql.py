"""DuckDB reference queries for :mod:`tallyhouse.plans.graph`."""

from tallyhouse.plans.games_sql import MERGED_GAMES, deduplicate_game_details_sql

_DEDUPLICATED_GAME_DETAILS = deduplicate_game_details_sql(
    "pts", "team_id", "team_abbreviation", "start_position", "player_name"
)

TEAM_VERTEX_JOB = """
SELECT DISTINCT ON (home_team_id)
       home_team_id AS identifier, 'team' AS type, home_abbreviation AS abbreviation,
       home_nickname AS nickname, home_city AS city, home_arena AS arena,
       home_yearfounded::VARCHAR AS year_founded
FROM games
WHERE home_team_id IS NOT NULL
ORDER BY game_id, home_abbreviation DESC, home_nickname DESC, home_city DESC, home_arena DESC,
         home_yearfounded DESC
"""

GAME_VERTICES_LOAD = f"""
SELECT game_id::VARCHAR AS identifier, 'game' AS type, pts_home, pts_away,
       if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team
FROM ({MERGED_GAMES})
"""

PLAYER_VERTICES_LOAD = """
SELECT player_id::VARCHAR AS identifier, 'player' AS type, max(player_name) AS player_name,
       count(*) AS number_of_games, sum(pts) AS total_points,
       list_sort(list_distinct(list(team_id))) AS teams
FROM game_details
WHERE player_id IS NOT NULL
GROUP BY player_id
"""

PLAYER_GAME_EDGES_LOAD = f"""
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       start_position, pts, team_id, team_abbreviation
FROM ({_DEDUPLICATED_GAME_DETAILS})
"""

PLAYER_TEAM_EDGES_LOAD = """
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       count(DISTINCT game_id) AS num_games
FROM game_details
WHERE player_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY player_id, team_id
"""

PLAYER_PAIR_EDGES_LOAD = f"""
WITH lines AS ({_DEDUPLICATED_GAME_DETAILS})
SELECT a.player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       b.player_id::VARCHAR AS object_identifier, 'player' AS object_type,
       if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
       max(a.player_name) AS subject_player_name, max(b.player_name) AS object_player_name,
       count(*) AS num_games, sum(a.pts) AS subject_points, sum(b.pts) AS object_points
FROM lines a JOIN lines b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY ALL
"""

PROPERTY_GRAPH_BUILD = f"""
WITH vertices AS (
    SELECT identifier, type FROM ({GAME_VERTICES_LOAD})
    UNION ALL SELECT identifier::VARCHAR, type FROM ({TEAM_VERTEX_JOB})
    UNION ALL SELECT identifier, type FROM ({PLAYER_VERTICES_LOAD})
),
edges AS (({PLAYER_GAME_EDGES_LOAD}) UNION ALL BY NAME ({PLAYER_PAIR_EDGES_LOAD}))
SELECT 'vertex' AS element, type, count(*) AS row_count, 0 AS dangling FROM vertices GROUP BY type
UNION ALL
SELECT 'edge', edge_type, count(*), count(*) FILTER (a.type IS NULL OR b.type IS NULL)
FROM edges
LEFT JOIN vertices a ON a.identifier = subject_identifier AND a.type = subject_type
LEFT JOIN vertices b ON b.identifier = object_identifier AND b.type = object_type
GROUP BY edge_type
"""

GRAPH_MAX_POINTS = """
SELECT name AS player_name, floor(max(pts))::BIGINT AS max_points
FROM (SELECT *, max(player_name) OVER (PARTITION BY player_id) AS name FROM game_details)
WHERE player_id IS NOT NULL AND game_id IS NOT NULL
GROUP BY name
"""

GRAPH_PLAYER_COMPARISON = f"""
SELECT subject_identifier, object_identifier, edge_type, player_name,
       number_of_games / if(total_points = 0, 1, total_points) AS games_per_point,
       subject_points, num_games
FROM ({PLAYER_PAIR_EDGES_LOAD}) JOIN ({PLAYER_VERTICES_LOAD}) ON identifier = subject_identifier
"""
