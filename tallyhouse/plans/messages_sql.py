"""DuckDB reference queries for :mod:`tallyhouse.plans.messages`."""

from tallyhouse.streaming.counts_sql import STREAM_SESSIONS
from tallyhouse.streaming.messages_sql import VALID_MESSAGES

SESSION_HOST_STATS = f"""
WITH sessions AS ({STREAM_SESSIONS})
SELECT scope, host, count(*) AS num_sessions, sum(size)::BIGINT AS num_events,
       avg(size) AS avg_events_per_session
FROM (SELECT 'host' AS scope, host, num_events AS size FROM sessions
      UNION ALL
      SELECT 'family', 'kurstav.example', num_events FROM sessions
      WHERE ends_with('.' || host, '.kurstav.example'))
GROUP BY ALL
"""

LATE_MESSAGE_AUDIT = f"""
SELECT window_start, host, count(*) FILTER (NOT late) AS on_time_messages,
       count(*) FILTER (late) AS late_messages
FROM (SELECT *, max(event_timestamp) OVER (ORDER BY arrived_at, message_id)
                    >= window_start + INTERVAL 315 SECOND AS late
      FROM ({VALID_MESSAGES}))
GROUP BY ALL
"""
