"""DuckDB reference queries for :mod:`tallyhouse.plans.growth`."""

GROWTH_ACCOUNTING_BACKFILL = """
WITH visits AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
known AS (
    SELECT *, day + unnest(generate_series(0, DATE '2023-04-02' - day))::INT AS date FROM visits
),
snapshots AS (
    SELECT user_id, date, min(day) AS first_active_date, max(day) AS last_active_date,
           list(day ORDER BY day) AS dates_active, date - max(day) FILTER (day < date) AS gap
    FROM known
    GROUP BY user_id, date
)
SELECT user_id::VARCHAR AS user_id, first_active_date, last_active_date,
       CASE WHEN date = first_active_date THEN 'New'
            WHEN date = last_active_date THEN if(gap = 1, 'Retained', 'Resurrected')
            ELSE if(gap = 1, 'Churned', 'Stale') END AS daily_active_state,
       CASE WHEN date = first_active_date THEN 'New'
            WHEN gap <= 7 THEN 'Retained'
            WHEN date = last_active_date THEN 'Resurrected'
            ELSE if(gap = 8, 'Churned', 'Stale') END AS weekly_active_state,
       dates_active, date
FROM snapshots
"""

GROWTH_ACCOUNTING_DAILY_LOAD = f"""
SELECT * FROM ({GROWTH_ACCOUNTING_BACKFILL}) WHERE date = DATE '2023-03-10'
"""

_RETENTION = """
(date - first_active_date)::INT AS days_since_first_active, count(*) AS num_users,
count(*) FILTER (date = last_active_date) AS active_users,
avg((date = last_active_date)::INT) AS pct_active
"""

RETENTION_CURVE = (
    f"SELECT {_RETENTION} FROM ({GROWTH_ACCOUNTING_BACKFILL}) GROUP BY ALL"
)

RETENTION_BY_COHORT = f"""
SELECT date_trunc('week', first_active_date)::DATE AS cohort_week, {_RETENTION}
FROM ({GROWTH_ACCOUNTING_BACKFILL})
GROUP BY ALL
"""


def state_counts(state_column: str, by: str = "NULL") -> str:
    """Build the SELECT expressions for a growth report on a daily or weekly ``state_column``."""
    return f"""
count(*) FILTER ({state_column} = 'New') AS new_users,
count(*) FILTER ({state_column} = 'Retained') AS retained_users,
count(*) FILTER ({state_column} = 'Resurrected') AS resurrected_users,
count(*) FILTER ({state_column} = 'Churned') AS churned_users,
count(*) FILTER ({state_column} = 'Stale') AS stale_users,
new_users + retained_users + resurrected_users AS active_users,
active_users - lag(active_users, 1, 0) OVER (PARTITION BY {by} ORDER BY date) AS net_growth
"""


DAILY_GROWTH_REPORT = f"""
SELECT date, {state_counts("daily_active_state")} FROM ({GROWTH_ACCOUNTING_BACKFILL}) GROUP BY date
"""

WEEKLY_GROWTH_REPORT = f"""
SELECT date, {state_counts("weekly_active_state")} FROM ({GROWTH_ACCOUNTING_BACKFILL}) GROUP BY date
"""

ENGAGEMENT_REPORT = f"""
SELECT date, count(*) FILTER (last_active_date = date) AS dau,
       count(*) FILTER (last_active_date >= date - 6) AS wau,
       count(*) FILTER (last_active_date >= date - 29) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM ({GROWTH_ACCOUNTING_BACKFILL})
GROUP BY date
"""
