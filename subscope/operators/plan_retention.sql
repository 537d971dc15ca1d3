SELECT pl.plan_name, CASE WHEN (n) IS NULL OR (n) = 0 THEN NULL ELSE CAST((sign(100 * a) * sign(n) * ((200 * abs(100 * a) + abs(n)) // (2 * abs(n)))) * 0.01 AS DECIMAL(5,2)) END AS retention_rate_pct
FROM (SELECT plan_id, count(*) FILTER (WHERE subscription_status = 'Active') AS a, count(*) AS n
      FROM subscriptions GROUP BY plan_id) x
JOIN plans pl ON pl.plan_id = x.plan_id
