"""DuckDB reference queries for :mod:`tallyhouse.plans.games`."""

from tallyhouse.plans.players_sql import SEASON_ENTRIES


def deduplicate_game_details_sql(*order_columns: str) -> str:
    """Build SQL for the greatest row by ``order_columns`` (nulls last) per non-null game and player."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_columns)
    return f"""
SELECT * FROM game_details
WHERE game_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY {order_by}) = 1
"""


MERGED_GAMES = """
SELECT *, CASE home_team_wins WHEN 1 THEN home_team_id WHEN 0 THEN visitor_team_id END AS winner
FROM (SELECT game_id, max(COLUMNS(* EXCLUDE game_id)) FROM games GROUP BY game_id)
"""

GAME_DETAILS_DEDUPE = """
SELECT DISTINCT ON (game_id, player_id) *
FROM game_details
ORDER BY pts DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
"""

GAME_GROUPING_SETS = f"""
SELECT CASE WHEN grouping(player_id) = 1 THEN 'team'
            WHEN grouping(season) = 1 THEN 'player_team'
            ELSE 'player_season' END AS aggregation_level,
       player_id, team_id, season, coalesce(sum(pts), 0) AS total_points,
       count(DISTINCT game_id) AS num_games,
       count(DISTINCT game_id) FILTER (team_id = winner) AS num_wins
FROM ({deduplicate_game_details_sql("pts", "team_id")}) JOIN ({MERGED_GAMES}) USING (game_id)
GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))
"""

GAME_LEADERS = f"""
SELECT aggregation_level,
       row_number() OVER (
           PARTITION BY aggregation_level ORDER BY score DESC, player_id, team_id, season
       )::INT AS place,
       player_id, team_id, season, score
FROM (SELECT *, if(aggregation_level = 'team', num_wins, total_points) AS score
      FROM ({GAME_GROUPING_SETS})
      WHERE team_id IS NOT NULL OR season IS NOT NULL)
QUALIFY place <= 10
"""

TEAM_BEST_90_GAME_STRETCH = f"""
WITH stretches AS (
    SELECT team_id, game_date_est,
           count(*) FILTER (team_id = winner) OVER (
               PARTITION BY team_id ORDER BY game_date_est, game_id ROWS 89 PRECEDING) AS wins
    FROM (SELECT DISTINCT team_id, game_id FROM game_details) JOIN ({MERGED_GAMES}) USING (game_id)
    WHERE team_id IS NOT NULL AND game_date_est IS NOT NULL
)
SELECT team_id, count(*) AS num_games, max(wins) AS most_wins,
       first(game_date_est ORDER BY wins DESC, game_date_est) AS end_date
FROM stretches
GROUP BY team_id
"""

PLAYER_SCORING_STREAKS = f"""
WITH numbered AS (
    SELECT player_id, coalesce(pts > 10, false) AS scored,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id) AS n
    FROM ({deduplicate_game_details_sql("pts")}) JOIN ({MERGED_GAMES}) USING (game_id)
    WHERE game_date_est IS NOT NULL
)
SELECT player_id, count(*) AS num_games, max(n - last_miss) AS longest_streak
FROM (SELECT *, max(if(scored, 0, n)) OVER (PARTITION BY player_id ORDER BY n) AS last_miss
      FROM numbered)
GROUP BY player_id
"""

POINTS_BY_PRIOR_SCORING_CLASS = f"""
WITH lines AS (
    SELECT player_name, season, pts
    FROM ({deduplicate_game_details_sql("pts", "player_name")}) JOIN ({MERGED_GAMES}) USING (game_id)
    WHERE season IS NOT NULL AND pts IS NOT NULL
)
SELECT lines.season, coalesce(scoring_class, 'unknown') AS prior_class,
       coalesce(played.season = lines.season - 1, false) AS was_active,
       count(*) AS num_lines, sum(lines.pts) AS total_points, avg(lines.pts) AS avg_points
FROM lines
ASOF LEFT JOIN ({SEASON_ENTRIES}) played
            ON lines.player_name = played.player_name AND lines.season > played.season
GROUP BY ALL
"""
