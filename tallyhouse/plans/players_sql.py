"""DuckDB reference queries for :mod:`tallyhouse.plans.players`."""

_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)
_MAX_ATTRIBUTES = ", ".join(f"max({name}) AS {name}" for name in _ATTRIBUTES)
_FIRST_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY season, {name} DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _ATTRIBUTES
)

SEASON_ENTRIES = """
SELECT player_name, season, gp, pts, reb, ast,
       CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average'
            ELSE 'bad' END AS scoring_class
FROM player_seasons
WHERE season >= 1996
QUALIFY row_number() OVER (
    PARTITION BY player_name, season ORDER BY pts DESC, gp DESC, reb DESC, ast DESC
) = 1
"""

_SNAPSHOTS = f"""
SELECT player_name,
       list(struct_pack(season, gp, pts, reb, ast) ORDER BY season) AS seasons,
       arg_max(scoring_class, season) AS scoring_class,
       (year - max(season))::INT AS years_since_last_active,
       year = max(season) AS is_active,
       year::INT AS current_season
FROM ({SEASON_ENTRIES}) JOIN range(1996, 2023) years(year) ON season <= year
GROUP BY player_name, year
"""

PLAYERS_BACKFILL = f"""
SELECT *
FROM (SELECT player_name, {_MAX_ATTRIBUTES}
      FROM player_seasons WHERE season BETWEEN 1996 AND 2022 GROUP BY player_name)
JOIN ({_SNAPSHOTS}) USING (player_name)
"""

PLAYERS_SEASON_LOAD = f"""
SELECT *
FROM (SELECT player_name, {_FIRST_ATTRIBUTES}
      FROM player_seasons WHERE season BETWEEN 1996 AND 2022 GROUP BY player_name)
JOIN ({_SNAPSHOTS}) USING (player_name)
WHERE current_season = 2022
"""

PLAYERS_SCD_JOB = f"""
SELECT player_name, scoring_class,
       min(current_season) AS start_date, max(current_season) AS end_date
FROM (SELECT *, current_season - row_number() OVER (
                    PARTITION BY player_name, scoring_class ORDER BY current_season) AS island
      FROM ({_SNAPSHOTS}))
GROUP BY player_name, scoring_class, island
"""


def _build_status_scd_sql(season: int) -> str:
    return f"""
SELECT player_name, scoring_class, is_active,
       min(current_season) AS start_season, max(current_season) AS end_season,
       {season} AS current_season
FROM (SELECT *, current_season - row_number() OVER (
                    PARTITION BY player_name, scoring_class, is_active ORDER BY current_season
                ) AS island
      FROM ({_SNAPSHOTS}) WHERE current_season <= {season})
GROUP BY player_name, scoring_class, is_active, island
"""


PLAYERS_SCD_BACKFILL = _build_status_scd_sql(2021)
PLAYERS_SCD_INCREMENTAL = _build_status_scd_sql(2022)

PLAYER_LIFECYCLE_STATES = f"""
WITH snapshots AS ({_SNAPSHOTS})
SELECT present.player_name, present.current_season, present.is_active,
       CASE WHEN past.player_name IS NULL THEN 'New'
            WHEN past.is_active THEN if(present.is_active, 'Continued Playing', 'Retired')
            ELSE if(present.is_active, 'Returned from Retirement', 'Stayed Retired') END AS state
FROM snapshots present
LEFT JOIN snapshots past
       ON past.player_name = present.player_name
      AND past.current_season = present.current_season - 1
"""

PLAYERS_HISTORY_UNNEST = f"""
SELECT player_name,
       row_number() OVER (PARTITION BY player_name ORDER BY season)::INT AS entry_number,
       season, gp, pts, reb, ast
FROM ({SEASON_ENTRIES})
WHERE season <= 2022
"""

PLAYERS_POINTS_GROWTH = f"""
SELECT player_name,
       min(season) AS first_season, first(pts ORDER BY season) AS first_pts,
       max(season) AS latest_season, last(pts ORDER BY season) AS latest_pts,
       latest_pts / if(first_pts = 0, 1, first_pts) AS ratio_most_recent_to_first,
       arg_max(scoring_class, season) AS scoring_class
FROM ({SEASON_ENTRIES})
WHERE season <= 2022
GROUP BY player_name
"""
