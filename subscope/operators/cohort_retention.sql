WITH cohorts AS (SELECT user_id, date_trunc('month', min(start_date)) AS began FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id),
sizes AS (SELECT began, count(*) AS cohort_users FROM cohorts GROUP BY began),
active AS (SELECT began, date_diff('month', began, activity_date) AS months_since, count(DISTINCT user_id) AS active_users
  FROM usage_logs JOIN cohorts USING (user_id) WHERE activity_date >= began GROUP BY ALL)
SELECT strftime(began, '%Y-%m') AS cohort_month, months_since, cohort_users, active_users,
  CAST(round(CAST(active_users * 100 AS DECIMAL(18, 6)) / cohort_users, 2) AS DECIMAL(5, 2)) AS retention_pct
FROM active JOIN sizes USING (began)
