WITH l AS (SELECT user_id, max(activity_date) AS last_used FROM usage_logs GROUP BY user_id)
SELECT u.user_id, u.status, l.last_used FROM users u JOIN l ON l.user_id = u.user_id
WHERE l.last_used <= DATE '2026-01-01' - INTERVAL 60 DAY
