"""DuckDB reference queries for :mod:`tallyhouse.plans.experiments`."""

from tallyhouse.plans.growth_sql import GROWTH_ACCOUNTING_BACKFILL, state_counts

_BUTTON_COLOR = """['Blue', 'Green', 'Red', 'Orange'][
    1 + (('0x' || md5('button_color_v3:' || user_id)[:8])::BIGINT >> 30)]"""
_SIGNUP_OFFER = """['control', 'treatment'][
    1 + (('0x' || md5('signup_offer:' || user_id)[:8])::BIGINT >> 31)]"""

_EXPOSED_USERS = """
SELECT user_id, min(event_time) AS first_exposure
FROM web_events
WHERE url = '/tasks' AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
"""

EXPERIMENT_ASSIGNMENT = f"""
WITH users AS (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)
SELECT 'button_color_v3' AS experiment, user_id, {_BUTTON_COLOR} AS variant FROM users
UNION ALL
SELECT 'signup_offer', user_id, {_SIGNUP_OFFER} FROM users
"""

EXPERIMENT_ALLOCATION_CHECK = f"""
WITH cells AS (
    SELECT 'button_color_v3' AS experiment, unnest(['Blue', 'Green', 'Red', 'Orange']) AS variant,
           0.25::DOUBLE AS weight
    UNION ALL
    SELECT 'signup_offer', unnest(['control', 'treatment']), 0.5
),
exposed AS (SELECT * FROM ({EXPERIMENT_ASSIGNMENT}) JOIN ({_EXPOSED_USERS}) USING (user_id))
SELECT *, (num_users - expected_users) / nullif(sqrt(expected_users * (1 - weight)), 0) AS z_score
FROM (SELECT experiment, variant, weight, count(user_id) AS num_users,
             sum(count(user_id)) OVER (PARTITION BY experiment) * weight AS expected_users
      FROM cells LEFT JOIN exposed USING (experiment, variant)
      GROUP BY experiment, variant, weight)
"""

EXPERIMENT_DAILY_GROWTH = f"""
SELECT {_SIGNUP_OFFER} AS variant, date, {state_counts("daily_active_state", by="variant")}
FROM ({GROWTH_ACCOUNTING_BACKFILL})
GROUP BY variant, date
"""

EXPERIMENT_PARAMETERS = f"""
SELECT *, {_BUTTON_COLOR} AS variant, if(variant = 'Blue', 'blue', variant) AS button_color,
       if(variant IN ('Red', 'Orange'), 'Start today', 'Welcome') AS paragraph_text,
       if(button_color IN ('Red', 'Orange'), 2, 1) AS task_id
FROM ({_EXPOSED_USERS})
"""

EXPERIMENT_SIGNUP_CONVERSION = f"""
WITH cells AS (
    SELECT {_BUTTON_COLOR} AS variant, count(DISTINCT user_id) AS num_users,
           count(DISTINCT user_id) FILTER (url = '/signup' AND event_time > first_exposure)
               AS num_converted,
           num_converted / num_users AS conversion_rate
    FROM ({_EXPOSED_USERS}) JOIN web_events USING (user_id)
    GROUP BY variant
),
compared AS (
    SELECT cells.*, blue.conversion_rate AS base, blue.num_users AS base_users,
           (cells.num_converted + blue.num_converted) / (cells.num_users + blue.num_users) AS pooled
    FROM cells LEFT JOIN cells blue ON blue.variant = 'Blue' AND cells.variant <> 'Blue'
)
SELECT variant, num_users, num_converted, conversion_rate,
       conversion_rate / nullif(base, 0) - 1 AS lift,
       (conversion_rate - base)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / num_users + 1 / base_users)), 0) AS z_score
FROM compared
"""


def _compare_means_sql(user_metrics_sql: str) -> str:
    return f"""
WITH cells AS (
    SELECT metric, {_SIGNUP_OFFER} AS variant, count(*) AS num_users, avg(value) AS mean,
           var_samp(value) AS variance
    FROM ({user_metrics_sql})
    GROUP BY ALL
)
SELECT cells.*, cells.mean / nullif(base.mean, 0) - 1 AS lift,
       (cells.mean - base.mean)
           / nullif(sqrt(cells.variance / cells.num_users + base.variance / base.num_users), 0)
           AS t_score
FROM cells
LEFT JOIN cells base
       ON base.metric = cells.metric AND base.variant = 'control' AND cells.variant <> 'control'
"""


_USER_ENGAGEMENT = f"""
SELECT user_id, unnest(['hits_7d', 'active_days_28d']) AS metric, unnest([hits, days]) AS value
FROM (SELECT user_id,
             count(*) FILTER (event_time > first_exposure
                              AND event_time <= first_exposure + INTERVAL 7 DAY) AS hits,
             count(DISTINCT event_time::DATE)
                 FILTER (event_time > first_exposure
                         AND event_time <= first_exposure + INTERVAL 28 DAY) AS days
      FROM ({_EXPOSED_USERS}) JOIN web_events USING (user_id)
      GROUP BY user_id)
"""

_USER_RETENTION = f"""
SELECT user_id, 'back_in_week_' || week AS metric,
       max((event_time > first_exposure + to_days(7 * (week - 1))
            AND event_time <= first_exposure + to_days(7 * week))::INT) AS value
FROM (SELECT *, unnest([1, 2, 4]) AS week FROM ({_EXPOSED_USERS})) JOIN web_events USING (user_id)
WHERE first_exposure::DATE <= DATE '2023-04-02' - 28
GROUP BY user_id, week
"""

_USER_REVENUE = """
SELECT user_id, 'revenue' AS metric,
       coalesce(sum(value) FILTER (event_type = 'purchase' AND isfinite(value) AND ts > exposed
                                   AND ts <= exposed + INTERVAL 14 DAY), 0) AS value
FROM (SELECT *, min(ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id) AS exposed
      FROM events)
WHERE user_id IS NOT NULL AND exposed IS NOT NULL
GROUP BY user_id
"""

EXPERIMENT_ENGAGEMENT = _compare_means_sql(_USER_ENGAGEMENT)
EXPERIMENT_RETENTION = _compare_means_sql(_USER_RETENTION)
EXPERIMENT_REVENUE = (
    f"SELECT * EXCLUDE metric FROM ({_compare_means_sql(_USER_REVENUE)})"
)
