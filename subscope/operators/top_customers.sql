SELECT user_id, lifetime_value AS total_spent FROM (SELECT s.user_id, CAST(sum(p.amount) AS BIGINT) AS lifetime_value
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p
JOIN subscriptions s ON s.subscription_id = p.subscription_id
JOIN users u ON u.user_id = s.user_id
GROUP BY s.user_id)
ORDER BY total_spent DESC, user_id LIMIT 10
