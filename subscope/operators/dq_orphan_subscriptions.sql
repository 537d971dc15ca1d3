SELECT count(*) AS orphan_subscriptions FROM subscriptions s
LEFT JOIN users u ON u.user_id = s.user_id WHERE u.user_id IS NULL
