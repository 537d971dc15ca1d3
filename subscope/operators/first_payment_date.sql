SELECT s.user_id, min(p.payment_date) AS first_payment_date
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p JOIN subscriptions s ON s.subscription_id = p.subscription_id
JOIN users u ON u.user_id = s.user_id GROUP BY s.user_id
