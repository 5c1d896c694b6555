"""DuckDB reference query for :mod:`tallyhouse.plans.nightly`."""

NIGHTLY_ACTIVITY_RUN = """
WITH keyed AS (
    SELECT 'user' AS subject, user_id::VARCHAR AS key, event_time::DATE AS day FROM web_events
    UNION ALL
    SELECT 'host', host, event_time::DATE FROM web_events
    UNION ALL
    SELECT 'browser', user_id || ' ' || coalesce(browser_type, 'unknown'), event_time::DATE
    FROM web_events JOIN devices USING (device_id)
),
tables(table_name, subject, measure) AS (
    VALUES ('users_cumulated', 'user', 'days'), ('hosts_cumulated', 'host', 'days'),
           ('user_devices_cumulated', 'browser', 'days'),
           ('users_growth_accounting', 'user', 'today'), ('monthly_user_site_hits', 'user', 'hits'),
           ('array_metrics', 'user', 'hits'), ('host_activity_reduced', 'host', 'hits')
),
runs AS (SELECT *, DATE '2023-03-31' + unnest([0, 1, 2]) AS run_date FROM tables)
SELECT run_date, table_name, count(DISTINCT key) AS num_rows,
       CASE measure WHEN 'days' THEN count(DISTINCT day || key)
                    WHEN 'today' THEN count(DISTINCT key) FILTER (day = run_date)
                    ELSE count(key) END AS control_total
FROM runs LEFT JOIN keyed
  ON runs.subject = keyed.subject AND day <= run_date
 AND day >= if(measure = 'hits', date_trunc('month', run_date), DATE '0001-01-01')
GROUP BY run_date, table_name, measure
"""
