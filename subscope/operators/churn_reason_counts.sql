SELECT c.cancellation_reason, count(*) AS churn_count
FROM cancellations c JOIN subscriptions s ON s.subscription_id = c.subscription_id
GROUP BY c.cancellation_reason ORDER BY churn_count DESC
