SELECT
  (SELECT count(*) AS total_users FROM users) AS total_users,
  (SELECT count(*) AS active_subscriptions FROM subscriptions WHERE subscription_status = 'Active') AS active_subscriptions,
  (SELECT count(*) AS churned_subscriptions FROM subscriptions WHERE subscription_status = 'Cancelled') AS churned_subscriptions,
  (SELECT CASE WHEN (n) IS NULL OR (n) = 0 THEN NULL ELSE CAST((sign(100 * c) * sign(n) * ((200 * abs(100 * c) + abs(n)) // (2 * abs(n)))) * 0.01 AS DECIMAL(5,2)) END AS churn_rate_percentage
FROM (SELECT count(*) FILTER (WHERE subscription_status = 'Cancelled') AS c, count(*) AS n FROM subscriptions)) AS churn_rate_percentage,
  (SELECT CAST(sum(amount) AS BIGINT) AS total_revenue FROM (SELECT * FROM payments WHERE payment_status = 'Success') p) AS total_revenue,
  (SELECT CAST(sum(session_duration_minutes) // count(session_duration_minutes) AS BIGINT) AS avg_session_minutes FROM usage_logs) AS avg_session_minutes,
  (SELECT count(DISTINCT user_id) AS active_users_last_30_days FROM usage_logs WHERE activity_date > DATE '2026-01-01' - INTERVAL 30 DAY) AS active_users_last_30_days,
  (SELECT count(*) AS total_tickets FROM support_tickets) AS total_tickets,
  (SELECT CAST(sum(date_diff('day', created_date, resolved_date)) // count(*) AS BIGINT) AS avg_resolution_days
FROM support_tickets WHERE resolved_date IS NOT NULL) AS avg_resolution_days,
  (SELECT CAST(sum(date_diff('day', start_date, coalesce(end_date, DATE '2026-01-01'))) // count(*) AS BIGINT) AS avg_subscription_days
FROM subscriptions) AS avg_subscription_days
