"""DuckDB reference queries for :mod:`tallyhouse.plans.matches`."""

_MAPS = "SELECT entry_id AS mapid, entry_name AS map_name FROM match_catalog WHERE kind = 'map'"
_MEDALS = """
SELECT entry_id AS medal_id, entry_name AS medal_name FROM match_catalog WHERE kind = 'medal'
"""

MATCH_BUCKETED_JOIN = """
SELECT match_id, player_gamertag, player_total_kills, player_total_deaths, is_team_game,
       playlist_id, completion_date
FROM match_details JOIN online_matches USING (match_id)
"""

MATCH_DAY_JOIN = f"""
SELECT *, '2016-01-01' AS ds
FROM ({MATCH_BUCKETED_JOIN})
WHERE completion_date::DATE = DATE '2016-01-01'
"""

MATCH_STAR_JOIN = f"""
SELECT match_id, player_gamertag, medal_id, playlist_id, mapid, map_name, completion_date,
       player_total_kills, player_total_deaths, medal_name, medal_count
FROM match_details
JOIN online_matches USING (match_id)
LEFT JOIN match_medals USING (match_id, player_gamertag)
LEFT JOIN ({_MAPS}) USING (mapid)
LEFT JOIN ({_MEDALS}) USING (medal_id)
"""

# Expected row count and total kills for every layout in the comparison.
LAYOUT_CONTENTS = """
SELECT count(DISTINCT (player_gamertag, playlist_id, mapid)) AS row_count,
       coalesce(sum(player_total_kills), 0)::BIGINT AS total_kills
FROM match_details JOIN online_matches USING (match_id)
"""

MATCH_DASHBOARD = """
WITH grouped AS (
    SELECT match_id, unnest(['day', 'playlist', 'map', 'overall']) AS aggregation_level,
           unnest([completion_date::DATE::VARCHAR, playlist_id, mapid, '(overall)']) AS group_value
    FROM online_matches
),
played AS (
    SELECT aggregation_level, group_value, count(DISTINCT match_id) AS num_matches,
           count(DISTINCT player_gamertag) AS num_players,
           coalesce(sum(player_total_kills), 0)::BIGINT AS total_kills,
           coalesce(sum(player_total_deaths), 0)::BIGINT AS total_deaths
    FROM grouped LEFT JOIN match_details USING (match_id)
    GROUP BY ALL
),
awarded AS (
    SELECT aggregation_level, group_value, coalesce(sum(medal_count), 0)::BIGINT AS total_medals
    FROM grouped LEFT JOIN match_medals USING (match_id)
    GROUP BY ALL
)
SELECT played.*, total_medals
FROM played
JOIN awarded ON played.aggregation_level = awarded.aggregation_level
            AND played.group_value IS NOT DISTINCT FROM awarded.group_value
"""

TOP_PLAYERS_BY_KILLS = """
SELECT row_number() OVER (ORDER BY avg_kills DESC, player_gamertag)::INT AS place, *
FROM (SELECT player_gamertag, count(*) AS num_matches,
             sum(player_total_kills)::BIGINT AS total_kills, total_kills / num_matches AS avg_kills
      FROM match_details WHERE player_total_kills IS NOT NULL GROUP BY player_gamertag)
QUALIFY place <= 10
"""

TOP_PLAYLISTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, playlist_id)::INT AS place, playlist_id,
       count(*) AS num_matches
FROM online_matches
WHERE playlist_id IS NOT NULL
GROUP BY playlist_id
QUALIFY place <= 10
"""

TOP_MAPS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, mapid)::INT AS place, mapid, map_name,
       count(*) AS num_matches
FROM online_matches LEFT JOIN ({_MAPS}) USING (mapid)
WHERE mapid IS NOT NULL
GROUP BY mapid, map_name
QUALIFY place <= 10
"""

TOP_MAPS_FOR_MEDAL = f"""
SELECT row_number() OVER (ORDER BY num_medals DESC, mapid)::INT AS place, *
FROM (SELECT mapid, map_name, coalesce(sum(medal_count), 0)::BIGINT AS num_medals
      FROM match_medals
      JOIN ({_MEDALS}) USING (medal_id)
      JOIN online_matches USING (match_id)
      LEFT JOIN ({_MAPS}) USING (mapid)
      WHERE medal_name = 'Killing Spree' AND mapid IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
"""
