SELECT e.user_id, e.total_sessions, e.total_minutes FROM (
  SELECT user_id, count(*) AS total_sessions, CAST(sum(session_duration_minutes) AS BIGINT) AS total_minutes
  FROM usage_logs GROUP BY user_id) e
WHERE e.total_sessions > 10
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = e.user_id AND s.subscription_status = 'Active')
