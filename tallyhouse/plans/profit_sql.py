"""DuckDB reference queries for :mod:`tallyhouse.plans.profit`."""

_LEDGER = """
SELECT user_id, date_trunc('month', paid_at)::DATE AS month_start,
       coalesce(amount_cents, 0) AS revenue, 0 AS cost
FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT user_id, date_trunc('month', incurred_on)::DATE, 0, coalesce(amount_cents, 0)
FROM (SELECT DISTINCT * FROM costs)
"""

_AMOUNT_AGGREGATES = """
sum(revenue)::BIGINT AS revenue_cents, sum(cost)::BIGINT AS cost_cents,
sum(revenue - cost)::BIGINT AS profit_cents
"""

UNIT_PROFIT_REPORT = f"""
WITH entries AS (
    SELECT *, CASE
        WHEN NOT EXISTS (
            FROM web_events AS hit
            WHERE hit.user_id = entry.user_id AND url = '/tasks'
              AND event_time < month_start + INTERVAL 1 MONTH
        ) THEN 'unexposed'
        WHEN md5('signup_offer:' || user_id) < '8' THEN 'control'
        ELSE 'treatment' END AS variant
    FROM ({_LEDGER}) AS entry
    WHERE user_id IS NOT NULL AND month_start IS NOT NULL
)
SELECT if(user_id IS NULL, 'cell', 'user') AS aggregation_level, month_start, variant, user_id,
       count(DISTINCT user_id) AS num_users, {_AMOUNT_AGGREGATES}, profit_cents / num_users AS profit_per_user
FROM entries
GROUP BY month_start, variant, ROLLUP (user_id)
"""

AGGREGATE_PROFIT_REPORT = f"""
SELECT month_start, {_AMOUNT_AGGREGATES}, if(revenue_cents > 0, profit_cents / revenue_cents, NULL) AS margin,
       count(DISTINCT user_id) FILTER (attributed) AS num_users,
       sum(if(attributed, revenue - cost, 0))::BIGINT AS unit_profit_cents,
       sum(if(attributed, 0, revenue))::BIGINT AS unattributed_revenue_cents,
       sum(if(attributed, 0, cost))::BIGINT AS unattributed_cost_cents
FROM (SELECT *, user_id IS NOT NULL AND month_start IS NOT NULL AS attributed FROM ({_LEDGER}))
GROUP BY month_start
"""
