SELECT count(*) AS active_users_without_subscription FROM users u
WHERE u.status = 'Active' AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.user_id)
