WITH l AS (SELECT user_id, max(activity_date) AS last_used FROM usage_logs GROUP BY user_id)
SELECT s.subscription_id FROM subscriptions s
JOIN users u ON u.user_id = s.user_id
JOIN l ON l.user_id = s.user_id
WHERE l.last_used <= DATE '2026-01-01' - INTERVAL 90 DAY
