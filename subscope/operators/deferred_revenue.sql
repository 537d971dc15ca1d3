WITH paid AS (SELECT date_trunc('month', payment_date) AS m, amount,
    subscription_id IN (SELECT subscription_id FROM subscriptions JOIN plans USING (plan_id) WHERE billing_cycle = 'Yearly') AS yearly
  FROM payments WHERE payment_status = 'Success'),
parts AS (SELECT CAST(m + to_months(CAST(n AS INTEGER)) AS DATE) AS m, CASE WHEN n = 0 THEN amount ELSE 0 END AS collected,
    CASE WHEN yearly THEN round(CAST(amount * (n + 1) AS DECIMAL(18, 6)) / 12, 2) - round(CAST(amount * n AS DECIMAL(18, 6)) / 12, 2) WHEN n = 0 THEN amount END AS earned
  FROM paid, range(12) AS r(n) WHERE n = 0 OR yearly),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM parts), (SELECT max(m) FROM parts), INTERVAL 1 MONTH)) AS DATE) AS m)
SELECT strftime(m, '%Y-%m') AS month, CAST(coalesce(sum(collected), 0) AS DECIMAL(18, 2)) AS collected,
  CAST(round(coalesce(sum(earned), 0), 2) AS DECIMAL(18, 2)) AS earned,
  CAST(round(sum(coalesce(sum(collected), 0) - coalesce(sum(earned), 0)) OVER (ORDER BY m), 2) AS DECIMAL(18, 2)) AS deferred_balance
FROM months LEFT JOIN parts USING (m) GROUP BY m
