"""DuckDB reference queries for :mod:`tallyhouse.plans.monthly`."""


def _build_date_spine_sql(key: str) -> str:
    """Build a date spine query over each key's active months, through the latest event date."""
    return f"""
WITH daily AS (
    SELECT {key}, event_time::DATE AS day, count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events
    WHERE {key} IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS day
    FROM (SELECT {key}, date_trunc('month', day)::DATE AS month_start, min(day) AS first_found_date
          FROM daily GROUP BY ALL)
)
SELECT * FROM calendar LEFT JOIN daily USING ({key}, day)
WHERE day <= (SELECT max(event_time)::DATE FROM web_events)
"""


MONTHLY_USER_SITE_HITS_LOAD = f"""
SELECT user_id, list(hits) OVER (PARTITION BY user_id, month_start ORDER BY day) AS hit_array,
       month_start, first_found_date, day AS date_partition
FROM ({_build_date_spine_sql("user_id")})
QUALIFY day >= first_found_date
"""

MONTHLY_SITE_HITS_AGG_JOB = f"""
WITH days AS (
    SELECT month_start, day, min(first_found_date) AS first_day, coalesce(sum(hits), 0) AS hits
    FROM ({_build_date_spine_sql("user_id")})
    GROUP BY ALL
)
SELECT day AS ds, month_start,
       sum(if(day(day) = 1, hits, 0)) OVER so_far::BIGINT AS num_hits_first_day,
       sum(if(day(day) = 2, hits, 0)) OVER so_far::BIGINT AS num_hits_second_day,
       sum(if(day(day) = 3, hits, 0)) OVER so_far::BIGINT AS num_hits_third_day
FROM days
WINDOW so_far AS (PARTITION BY month_start ORDER BY day)
QUALIFY day >= first_day
"""

ARRAY_METRICS_UPSERT = f"""
SELECT user_id, month_start, 'site_hits' AS metric_name,
       list(coalesce(hits, 0)::DOUBLE ORDER BY day) AS metric_array
FROM ({_build_date_spine_sql("user_id")})
GROUP BY user_id, month_start
"""

HOST_ACTIVITY_REDUCED_LOAD = f"""
SELECT month_start, host, list(coalesce(hits, 0) ORDER BY day) AS hit_array,
       list(coalesce(visitors, 0) ORDER BY day) AS unique_visitors
FROM ({_build_date_spine_sql("host")})
GROUP BY ALL
"""

ARRAY_METRICS_DAILY_TOTALS = f"""
SELECT 'site_hits' AS metric_name, day AS adjusted_date, coalesce(sum(hits), 0)::DOUBLE AS value
FROM ({_build_date_spine_sql("user_id")})
GROUP BY day
"""

ARRAY_LENGTH_PROFILE = f"""
SELECT month_start, len(metric_array)::INT AS array_length, count(*) AS row_count
FROM ({ARRAY_METRICS_UPSERT})
GROUP BY ALL
"""
