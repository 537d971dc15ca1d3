SELECT count(*) AS invalid_cancellation_status FROM cancellations c
JOIN subscriptions s ON s.subscription_id = c.subscription_id WHERE s.subscription_status <> 'Cancelled'
