"""DuckDB reference queries for :mod:`tallyhouse.plans.events`."""

DISTINCT_DEVICES = (
    "SELECT DISTINCT device_id, browser_type, device_type, os_type FROM devices"
)

EVENTS_ENRICHED_LOAD = f"""
SELECT url, referrer, browser_type AS browser_family, os_type AS os_family,
       device_type AS device_family, host, event_time, event_time::DATE AS event_date
FROM web_events LEFT JOIN ({DISTINCT_DEVICES}) USING (device_id)
"""

# DuckDB's upper() maps characters one-to-one, so expand the German sharp s to "ss" first.
IDENTIFIED_EVENTS = f"""
SELECT user_id, device_id, upper(replace(browser_type, 'ß', 'ss')) AS browser_type, os_type,
       device_type, coalesce(referrer, 'unknown') AS referrer, host, url, event_time
FROM web_events JOIN ({DISTINCT_DEVICES}) USING (device_id)
WHERE user_id IS NOT NULL
"""

USER_DEVICE_ACTIVITY_STAGING = """
SELECT user_id, device_id, count(*) AS event_counts,
       list_sort(list_distinct(list(host))) AS host_array, '2023-01-01' AS ds
FROM web_events
WHERE user_id IS NOT NULL
GROUP BY user_id, device_id
"""

DEVICES_PER_USER = f"""
SELECT user_id, max(event_counts) AS max_device_hits, sum(event_counts)::BIGINT AS total_hits,
       list_sort(list_distinct(list(device_id))) AS devices
FROM ({USER_DEVICE_ACTIVITY_STAGING})
GROUP BY user_id
"""

USERS_PER_DEVICE = """
SELECT device_id, device_type, list_sort(list(DISTINCT user_id)) AS users,
       count(DISTINCT user_id) AS num_users
FROM devices JOIN web_events USING (device_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
"""
