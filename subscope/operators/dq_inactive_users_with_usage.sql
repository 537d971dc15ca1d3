SELECT count(DISTINCT u.user_id) AS inactive_users_with_usage FROM users u
JOIN usage_logs l ON l.user_id = u.user_id WHERE u.status = 'Inactive'
