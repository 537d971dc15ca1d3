SELECT cancellation_reason, count(*) AS churn_count FROM cancellations GROUP BY cancellation_reason ORDER BY churn_count DESC
