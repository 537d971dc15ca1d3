SELECT CAST(sum(date_diff('day', s.start_date, c.cancellation_date)) // count(*) AS BIGINT) AS avg_days_to_churn
FROM cancellations c JOIN subscriptions s ON s.subscription_id = c.subscription_id
