SELECT count(DISTINCT user_id) AS active_users_last_30_days FROM usage_logs WHERE activity_date > DATE '2026-01-01' - INTERVAL 30 DAY
