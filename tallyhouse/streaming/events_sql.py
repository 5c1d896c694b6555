"""DuckDB reference queries for :mod:`tallyhouse.streaming.events`."""

from tallyhouse.streaming.messages_sql import PARSED_MESSAGES, VALID_MESSAGES

STREAM_MESSAGE_VALIDATION = f"""
SELECT message_id, status, url, referrer, user_agent, host, ip, headers, event_timestamp
FROM ({PARSED_MESSAGES})
"""

_GEOLOCATED_EVENTS = f"""
WITH valid AS ({VALID_MESSAGES}),
dotted AS (
    SELECT DISTINCT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS parts
    FROM valid
    WHERE regexp_full_match(ip, '([0-9]{{1,3}}[.]){{3}}[0-9]{{1,3}}')
),
places AS (
    SELECT DISTINCT ON (ip) ip, coalesce(country_code, '') AS country,
           coalesce(region_name, '') AS state, coalesce(city_name, '') AS city
    FROM (SELECT ip, parts[1] * 16777216 + parts[2] * 65536 + parts[3] * 256 + parts[4] AS address
          FROM dotted WHERE list_max(parts) <= 255)
    JOIN ip_ranges ON address BETWEEN ip_from AND ip_to
    ORDER BY ip_from DESC
)
SELECT *,
       if(country IS NULL, '{{}}', to_json(struct_pack(country, state, city))::VARCHAR) AS geodata
FROM valid LEFT JOIN places USING (ip)
"""

STREAM_GEODATA_JOB = f"""
SELECT ip, event_timestamp, referrer, host, url, geodata, country, state, city FROM ({_GEOLOCATED_EVENTS})
"""

STREAM_JSON_REPUBLISH = f"""
SELECT ip, event_time AS event_timestamp, referrer, host, url, country, state, city
FROM ({_GEOLOCATED_EVENTS})
"""
