SELECT subscription_id, count(*) AS payment_count FROM (SELECT * FROM payments WHERE payment_status = 'Success') p
GROUP BY subscription_id ORDER BY payment_count DESC
