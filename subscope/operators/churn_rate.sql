SELECT CASE WHEN (n) IS NULL OR (n) = 0 THEN NULL ELSE CAST((sign(100 * c) * sign(n) * ((200 * abs(100 * c) + abs(n)) // (2 * abs(n)))) * 0.01 AS DECIMAL(5,2)) END AS churn_rate_percentage
FROM (SELECT count(*) FILTER (WHERE subscription_status = 'Cancelled') AS c, count(*) AS n FROM subscriptions)
