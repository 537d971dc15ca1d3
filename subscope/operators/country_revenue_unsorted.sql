SELECT u.country, CAST(sum(p.amount) AS BIGINT) AS revenue
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p
JOIN subscriptions s ON s.subscription_id = p.subscription_id
JOIN users u ON u.user_id = s.user_id
GROUP BY u.country
