WITH paid AS (SELECT DISTINCT subscription_id, date_trunc('month', payment_date) AS m FROM payments WHERE payment_status = 'Success'
  AND subscription_id NOT IN (SELECT subscription_id FROM subscriptions JOIN plans USING (plan_id) WHERE billing_cycle = 'Yearly')),
steps AS (SELECT subscription_id, m, lead(m) OVER (PARTITION BY subscription_id ORDER BY m) AS n FROM paid)
SELECT subscription_id, strftime(m + INTERVAL 1 MONTH, '%Y-%m') AS gap_start, strftime(n - INTERVAL 1 MONTH, '%Y-%m') AS gap_end, date_diff('month', m, n) - 1 AS missing_months
FROM steps WHERE date_diff('month', m, n) > 1
