"""DuckDB reference queries for :mod:`tallyhouse.plans.actors`."""

ACTORS_BACKFILL = """
WITH rated AS (
    SELECT *, round(avg(rating) OVER (PARTITION BY actorid, film_year), 6) AS mean
    FROM actor_films
    WHERE film_year >= 1970
)
SELECT actorid,
       last(actor ORDER BY film_year, actor) FILTER (actor IS NOT NULL) AS actor,
       list(struct_pack(film, film_year, votes, rating, filmid) ORDER BY film_year, filmid)
           AS films,
       arg_max(CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good'
                    WHEN mean > 6 THEN 'average' ELSE 'bad' END, film_year) AS quality_class,
       max(film_year) = year AS is_active,
       year::INT AS current_year
FROM rated JOIN range(1970, 2023) years(year) ON film_year <= year
GROUP BY actorid, year
"""

ACTORS_YEAR_LOAD = f"SELECT * FROM ({ACTORS_BACKFILL}) WHERE current_year = 2022"


def _quality_history(year: int) -> str:
    return f"""
SELECT actorid, last(actor ORDER BY snapshots.current_year) AS actor, quality_class, is_active,
       min(current_year) AS start_year, max(current_year) AS end_year, {year} AS current_year
FROM (SELECT *, current_year - row_number() OVER (
                    PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS island
      FROM ({ACTORS_BACKFILL}) WHERE current_year <= {year}) snapshots
GROUP BY actorid, quality_class, is_active, island
"""


ACTORS_SCD_BACKFILL = _quality_history(2020)
ACTORS_SCD_INCREMENTAL = _quality_history(2021)
