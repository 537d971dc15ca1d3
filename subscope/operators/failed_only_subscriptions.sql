SELECT s.subscription_id FROM subscriptions s
WHERE EXISTS (SELECT 1 FROM payments p WHERE p.subscription_id = s.subscription_id)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.subscription_id = s.subscription_id AND p.payment_status = 'Success')
