"""DuckDB reference queries for :mod:`tallyhouse.streaming.messages`.

These and the other streaming reference queries return timestamps in UTC, without a time zone.
"""

PARSED_MESSAGES = """
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM traffic_messages
),
fields AS (
    SELECT message_id, arrived_at, body, body ->> 'url' AS url, body ->> 'referrer' AS referrer,
           body ->> 'user_agent' AS user_agent, body ->> 'host' AS host, body ->> 'ip' AS ip,
           body ->> 'headers' AS headers, body ->> 'event_time' AS event_time,
           try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS moment,
           if(strftime(moment, '%Y-%m-%dT%H:%M:%S.%gZ') = event_time, moment, NULL)
               AS event_timestamp
    FROM objects
)
SELECT *, CASE WHEN body IS NULL THEN 'bad_json' WHEN event_timestamp IS NULL THEN 'bad_time'
               ELSE 'ok' END AS status
FROM fields
"""

VALID_MESSAGES = f"""
SELECT *, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start
FROM ({PARSED_MESSAGES})
WHERE status = 'ok'
"""
