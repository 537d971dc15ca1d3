SELECT strftime(activity_date, '%Y-%m') AS month, count(DISTINCT user_id) AS active_users
FROM usage_logs GROUP BY 1 ORDER BY 1
