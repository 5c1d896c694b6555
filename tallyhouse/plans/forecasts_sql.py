"""DuckDB reference queries for :mod:`tallyhouse.plans.forecasts`, excluding the predictions."""

CHURN_OUTCOMES = """
SELECT user_id, min(age) FILTER (age >= 0)::INT AS days_since_last_active,
       NOT bool_or(age BETWEEN -14 AND -1) AS churned
FROM (SELECT user_id, DATE '2023-03-17' - event_time::DATE AS age FROM web_events)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING max(age) >= 0
"""

CONSECUTIVE_SEASONS = """
WITH points AS (SELECT player_name, season, max(pts) AS pts FROM player_seasons GROUP BY ALL)
SELECT a.player_name, b.season, a.pts AS previous_pts, b.pts AS actual_pts
FROM points a JOIN points b ON a.player_name = b.player_name AND a.season + 1 = b.season
WHERE b.season BETWEEN 2018 AND 2022 AND a.pts + b.pts IS NOT NULL
"""
