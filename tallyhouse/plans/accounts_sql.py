"""Plain DuckDB SQL equivalent of :mod:`tallyhouse.plans.accounts`."""

FREE_TO_PAID_REPORT = """
WITH sign_ups AS (
    SELECT user_id, min(event_time) AS signed_up_at
    FROM web_events
    WHERE url = '/api/v1/user' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
),
gaps AS (
    SELECT user_id, epoch_us(event_time)
               - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM web_events JOIN sign_ups USING (user_id)
    WHERE event_time >= signed_up_at
),
purchases AS (SELECT user_id, paid_at FROM payments WHERE amount_cents > 0 AND paid_at IS NOT NULL),
users AS (
    SELECT date_trunc('week', signed_up_at)::DATE AS cohort_week,
           (SELECT coalesce(sum(gap), 0) / 1e6 FROM gaps g
            WHERE g.user_id = s.user_id AND gap <= 300000000) AS seconds,
           NOT EXISTS (SELECT 1 FROM purchases p
                       WHERE p.user_id = s.user_id AND paid_at < signed_up_at) AS is_free,
           EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = s.user_id) AS has_bought
    FROM sign_ups s
)
SELECT cohort_week, count(*) AS num_signups, count(*) FILTER (is_free) AS free_users,
       count(*) FILTER (is_free AND has_bought) AS converted_users,
       converted_users / nullif(free_users, 0) AS conversion_rate,
       avg(seconds) AS mean_seconds_on_site
FROM users
GROUP BY cohort_week
"""
