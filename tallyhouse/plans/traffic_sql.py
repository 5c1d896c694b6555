"""DuckDB SQL reference queries for :mod:`tallyhouse.plans.traffic`."""

from tallyhouse.plans.events_sql import DISTINCT_DEVICES

_HITS_WITH_TRAFFIC_SOURCE = """
SELECT * REPLACE (
    CASE WHEN contains(referrer, 'linkedin') THEN 'Linkedin'
         WHEN contains(referrer, 't.co') THEN 'Twitter'
         WHEN contains(referrer, 'google') THEN 'Google'
         WHEN contains(referrer, 'lnkd') THEN 'Linkedin'
         WHEN contains(referrer, 'ombrel') OR contains(referrer, 'kurstav') THEN 'On Site'
         ELSE referrer END AS referrer)
FROM web_events
"""

REFERRER_TRAFFIC = f"""
SELECT referrer, count(*) AS num_hits, count(DISTINCT user_id) AS num_users
FROM ({_HITS_WITH_TRAFFIC_SOURCE})
GROUP BY referrer
"""


def _build_funnel_sql(counted: str) -> str:
    later_visits_subquery = """
        SELECT 1 FROM visits later
        WHERE later.user_id = visits.user_id AND later.day = visits.day
          AND later.event_time > visits.event_time"""
    return f"""
WITH visits AS (
    SELECT DISTINCT user_id, event_time, url, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT url, count(*) AS num_visits, count(*) FILTER (converts) AS num_conversions,
       num_conversions / num_visits AS conversion_rate
FROM (SELECT url, EXISTS ({later_visits_subquery}) AS goes_on,
             EXISTS ({later_visits_subquery} AND later.url = '/api/v1/user') AS converts
      FROM visits)
WHERE {counted}
GROUP BY url
HAVING num_visits > 100 AND num_conversions > 0
"""


FUNNEL_CONVERSION = _build_funnel_sql(counted="goes_on")
FUNNEL_CONVERSION_WITH_EXITS = _build_funnel_sql(counted="true")


def _build_trends_sql(week_predicate: str, previous_week_predicate: str) -> str:
    return f"""
WITH daily AS (
    SELECT referrer, url, event_time::DATE AS event_date, count(*) AS num_hits
    FROM ({_HITS_WITH_TRAFFIC_SOURCE})
    WHERE referrer IS NOT NULL AND event_time IS NOT NULL
      AND device_id IN (SELECT device_id FROM devices)
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY referrer, url ORDER BY event_date) AS n FROM daily
),
compared AS (
    SELECT a.*, b.num_hits AS hits, a.n - b.n AS rows_back,
           a.event_date - b.event_date AS days_back,
           last_day(a.event_date) = last_day(b.event_date) AS same_month
    FROM numbered a JOIN numbered b ON a.referrer = b.referrer AND a.url IS NOT DISTINCT FROM b.url
)
SELECT referrer, url, event_date, num_hits,
       sum(hits) FILTER ({week_predicate})::BIGINT AS weekly_rolling_count,
       sum(hits) FILTER ({previous_week_predicate})::BIGINT AS previous_weekly_rolling_count,
       sum(hits) FILTER (rows_back >= 0)::BIGINT AS running_count,
       num_hits / sum(hits) FILTER (same_month) AS pct_of_month,
       num_hits / sum(hits) AS pct_of_total
FROM compared
GROUP BY referrer, url, event_date, num_hits
HAVING sum(hits) > 500
"""


ROLLING_TRAFFIC = _build_trends_sql(
    "rows_back BETWEEN 0 AND 6", "rows_back BETWEEN 6 AND 13"
)
ROLLING_TRAFFIC_CALENDAR = _build_trends_sql(
    "days_back BETWEEN 0 AND 6", "days_back BETWEEN 7 AND 13"
)

DEVICE_HITS_DASHBOARD = f"""
WITH hits AS (
    SELECT coalesce(COLUMNS(['os_type', 'device_type', 'browser_type']), 'unknown')
    FROM web_events JOIN ({DISTINCT_DEVICES}) USING (device_id)
)
SELECT 'os_type__device_type__browser' AS aggregation_level, os_type, device_type, browser_type,
       count(*) AS number_of_hits
FROM hits GROUP BY ALL
UNION ALL
SELECT 'os_type', os_type, '(overall)', '(overall)', count(*) FROM hits GROUP BY ALL
UNION ALL
SELECT 'device_type', '(overall)', device_type, '(overall)', count(*) FROM hits GROUP BY ALL
UNION ALL
SELECT 'browser_type', '(overall)', '(overall)', browser_type, count(*) FROM hits GROUP BY ALL
"""

# Exact distinct counts that the visitor sketches approximate.
EXACT_HOST_VISITORS = """
WITH hits AS (
    SELECT host, user_id, event_time::DATE AS day
    FROM web_events
    WHERE host IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT host, 'day' AS grain, day AS period_start, count(*) AS num_hits,
       count(DISTINCT user_id) AS visitors
FROM hits GROUP BY ALL
UNION ALL
SELECT host, 'month', date_trunc('month', day)::DATE, count(*), count(DISTINCT user_id)
FROM hits GROUP BY ALL
UNION ALL
SELECT host, 'all', min(day), count(*), count(DISTINCT user_id) FROM hits GROUP BY ALL
"""
