SELECT count(*) AS early_payments FROM payments p
JOIN subscriptions s ON s.subscription_id = p.subscription_id WHERE p.payment_date < s.start_date
