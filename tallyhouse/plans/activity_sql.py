"""DuckDB reference queries for :mod:`tallyhouse.plans.activity`."""

_USER_DAYS = """
SELECT DISTINCT user_id, event_time::DATE AS day, DATE '2023-03-31' AS date, date - day AS age
FROM web_events
WHERE user_id IS NOT NULL AND event_time::DATE <= DATE '2023-03-31'
"""

_BROWSER_DAYS = """
SELECT DISTINCT user_id, coalesce(browser_type, 'unknown') AS browser_type,
       event_time::DATE AS day, DATE '2023-03-31' AS date, date - day AS age
FROM web_events JOIN devices USING (device_id)
WHERE user_id IS NOT NULL AND event_time::DATE <= DATE '2023-03-31'
"""

_BITMAP = "coalesce(sum(2 ** (32 - age)) FILTER (age BETWEEN 1 AND 31), 0)::BIGINT"

USERS_CUMULATED_DAILY_LOAD = f"""
SELECT user_id, list(day ORDER BY day) AS dates_active, date FROM ({_USER_DAYS}) GROUP BY ALL
"""

USER_DEVICES_CUMULATED_LOAD = f"""
SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist, date
FROM ({_BROWSER_DAYS})
GROUP BY ALL
"""

HOSTS_CUMULATED_LOAD = """
SELECT host, list_sort(list(DISTINCT event_time::DATE)) AS host_activity_datelist,
       DATE '2023-03-31' AS date
FROM web_events
WHERE host IS NOT NULL AND event_time::DATE <= DATE '2023-03-31'
GROUP BY host
"""

USER_DATELIST_INT_LOAD = f"""
SELECT user_id, {_BITMAP} AS datelist_int, date FROM ({_USER_DAYS}) GROUP BY ALL
"""

USER_ACTIVITY_FLAGS = f"""
SELECT user_id, {_BITMAP} AS datelist_int,
       bool_or(age BETWEEN 1 AND 31) AS monthly_active,
       count_if(age BETWEEN 1 AND 31)::INT AS l32,
       bool_or(age BETWEEN 1 AND 7) AS weekly_active,
       count_if(age BETWEEN 1 AND 7)::INT AS l7,
       bool_or(age BETWEEN 8 AND 14) AS weekly_active_previous_week
FROM ({_USER_DAYS})
GROUP BY user_id
"""

USER_DEVICES_DATELIST_INT = f"""
SELECT user_id, browser_type, {_BITMAP} AS datelist_int, date FROM ({_BROWSER_DAYS}) GROUP BY ALL
"""

USER_BROWSER_ACTIVITY_MAP = f"""
WITH users AS (
    SELECT user_id, date, list(browser_type ORDER BY browser_type) AS browsers,
           list(device_activity_datelist ORDER BY browser_type) AS lists,
           list(datelist_int ORDER BY browser_type) AS bitmaps
    FROM ({USER_DEVICES_CUMULATED_LOAD})
    JOIN ({USER_DEVICES_DATELIST_INT}) USING (user_id, browser_type, date)
    GROUP BY ALL
)
SELECT user_id, to_json(map(browsers, lists))::VARCHAR AS device_activity_datelist,
       to_json(map(browsers, bitmaps))::VARCHAR AS datelist_int, date
FROM users
"""
