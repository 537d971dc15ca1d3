SELECT CAST(sum(date_diff('day', start_date, coalesce(end_date, DATE '2026-01-01'))) // count(*) AS BIGINT) AS avg_subscription_days
FROM subscriptions
