"""DuckDB reference query for :mod:`tallyhouse.plans.locations`."""

from tallyhouse.streaming.events_sql import STREAM_GEODATA_JOB

HITS_BY_LOCATION = f"""
SELECT country, state, city, count(*) AS num_hits, count(DISTINCT ip) AS num_visitors
FROM ({STREAM_GEODATA_JOB})
GROUP BY ALL
"""
