SELECT DISTINCT u.user_id FROM users u
LEFT JOIN subscriptions s ON s.user_id = u.user_id
WHERE s.subscription_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM (SELECT * FROM payments WHERE payment_status = 'Success') p WHERE p.subscription_id = s.subscription_id)
