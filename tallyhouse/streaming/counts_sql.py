"""DuckDB reference queries for :mod:`tallyhouse.streaming.counts`."""

from tallyhouse.streaming.messages_sql import VALID_MESSAGES

STREAM_HOST_HITS = f"""
SELECT window_start, host, count(host) AS num_hits FROM ({VALID_MESSAGES}) GROUP BY ALL
"""

STREAM_HOST_REFERRER_HITS = f"""
SELECT window_start, host, referrer, count(host) AS num_hits FROM ({VALID_MESSAGES}) GROUP BY ALL
"""

STREAM_SESSIONS = f"""
WITH events AS (
    SELECT ip, host, event_timestamp AS time
    FROM ({VALID_MESSAGES})
    WHERE ip IS NOT NULL AND host IS NOT NULL
),
starts AS (
    SELECT DISTINCT *, time AS session_start
    FROM events
    WHERE NOT EXISTS (
        SELECT 1 FROM events earlier
        WHERE earlier.ip = events.ip AND earlier.host = events.host AND earlier.time < events.time
          AND earlier.time >= events.time - INTERVAL 5 MINUTE)
)
SELECT ip, host, session_start, max(time) + INTERVAL 5 MINUTE AS session_end, count(*) AS num_events
FROM events ASOF JOIN starts USING (ip, host, time)
GROUP BY ALL
"""
