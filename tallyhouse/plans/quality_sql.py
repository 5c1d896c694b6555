"""DuckDB reference queries for :mod:`tallyhouse.plans.quality`."""

KEY_VIOLATIONS = """
WITH keyed AS (
    SELECT 'game_details' AS table_name, [game_id, player_id]::VARCHAR[] AS key FROM game_details
    UNION ALL SELECT 'games', [game_id::VARCHAR] FROM games
    UNION ALL SELECT 'player_seasons', [player_name, season::VARCHAR] FROM player_seasons
    UNION ALL SELECT 'devices', [device_id::VARCHAR] FROM devices
    UNION ALL SELECT 'actor_films', [actorid, filmid] FROM actor_films
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2,
       if(list_count(key) < len(key), 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keyed
GROUP BY table_name, key
HAVING problem = 'null_key' OR row_count > 1
"""

SCHEMA_VIOLATIONS = """
WITH required AS (
    SELECT 'web_events' AS table_name, unnest(['host', 'url', 'event_time']) AS column_name,
           count(*) AS row_count, unnest([count(host), count(url), count(event_time)]) AS filled
    FROM web_events
    UNION ALL
    SELECT 'devices', unnest(['device_id', 'browser_type', 'os_type', 'device_type']), count(*),
           unnest([count(device_id), count(browser_type), count(os_type), count(device_type)])
    FROM devices
),
drafts AS (
    SELECT column_name, season, [draft_year, draft_round, draft_number][place] AS text
    FROM (VALUES (1, 'draft_year'), (2, 'draft_round'), (3, 'draft_number')) t(place, column_name)
    LEFT JOIN player_seasons ON true
)
SELECT table_name, column_name, 'required' AS rule, row_count, row_count - filled AS violations
FROM required
UNION ALL
SELECT 'player_seasons', column_name, 'integer', count(season),
       count(*) FILTER (text <> 'Undrafted' AND NOT (
           regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS INT) IS NOT NULL))
FROM drafts
GROUP BY column_name
"""

DOMAIN_VIOLATIONS = """
SELECT 'game_details' AS table_name, 'start_position' AS column_name,
       start_position AS bad_value, count(*) AS row_count
FROM game_details WHERE start_position NOT IN ('F', 'C', 'G') GROUP BY ALL
UNION ALL
SELECT 'games', 'game_status_text', game_status_text, count(*)
FROM games WHERE game_status_text NOT IN ('Final', 'Postponed') GROUP BY ALL
UNION ALL
SELECT 'games', 'home_team_wins', home_team_wins::VARCHAR, count(*)
FROM games WHERE home_team_wins NOT IN (0, 1) GROUP BY ALL
"""
