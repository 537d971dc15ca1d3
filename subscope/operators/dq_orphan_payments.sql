SELECT count(*) AS orphan_payments FROM payments p
LEFT JOIN subscriptions s ON s.subscription_id = p.subscription_id WHERE s.subscription_id IS NULL
