SELECT s.subscription_id, s.user_id, c.cancellation_date, c.cancellation_reason
FROM cancellations c JOIN subscriptions s ON s.subscription_id = c.subscription_id
