WITH m AS (
  SELECT user_id, strftime(activity_date, '%Y-%m') AS month, CAST(sum(session_duration_minutes) AS BIGINT) AS usage_time
  FROM usage_logs GROUP BY 1, 2),
l AS (SELECT user_id, month, usage_time, lag(usage_time) OVER (PARTITION BY user_id ORDER BY month) AS prev_usage FROM m)
SELECT user_id, month, usage_time, prev_usage FROM l WHERE 2 * usage_time < prev_usage
