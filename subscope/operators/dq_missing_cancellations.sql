SELECT count(*) AS missing_cancellations FROM subscriptions s
WHERE s.subscription_status = 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM cancellations c WHERE c.subscription_id = s.subscription_id)
