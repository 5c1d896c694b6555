"""DuckDB reference query for :mod:`tallyhouse.plans.audit`."""

EVENT_FEED_AUDIT = """
WITH hits AS (
    SELECT *, event_time::DATE AS day, 1 AS hit, row_number() OVER (
        PARTITION BY url, referrer, user_id, device_id, host, event_time
    ) AS copy
    FROM web_events
),
calendar AS (
    SELECT min(day) + unnest(generate_series(0, max(day) - min(day)))::INT AS date FROM hits
    UNION
    SELECT day FROM hits
),
days AS (
    SELECT date, count(hit) AS num_hits, count(hit) FILTER (copy > 1) AS repeated_hits,
           count(hit) FILTER (coalesce(host, '') = '' OR coalesce(url, '') = '') AS incomplete_hits,
           count(hit) FILTER (user_id IS NULL) AS anonymous_hits,
           count(device_id) FILTER (
               device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
           ) AS unknown_device_hits,
           num_hits / nullif(lag(num_hits, 7) OVER (ORDER BY date NULLS FIRST), 0) AS ratio,
           lag(date, 7) OVER (ORDER BY date NULLS FIRST) IS NOT NULL AS comparable
    FROM calendar LEFT JOIN hits ON date IS NOT DISTINCT FROM day
    GROUP BY date
)
SELECT * EXCLUDE (ratio, comparable), if(comparable, ratio, NULL) AS volume_ratio,
       CASE WHEN date IS NULL THEN 'undated' WHEN num_hits = 0 THEN 'missing'
            WHEN volume_ratio < 0.5 OR volume_ratio > 2 THEN 'volume' ELSE 'ok' END AS status
FROM days
"""
