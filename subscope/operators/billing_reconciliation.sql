WITH due AS (SELECT subscription_id, n, CAST(start_date + to_months(CAST(n AS INTEGER)) AS DATE) AS day, end_date, plan_id FROM subscriptions, range(200) AS r(n)),
held AS (SELECT subscription_id, n, day, coalesce((SELECT arg_max(c.new_plan_id, (c.change_date, c.change_id)) FROM plan_changes c
    WHERE c.subscription_id = due.subscription_id AND c.change_date <= due.day), plan_id) AS plan_id
  FROM due WHERE day <= DATE '2026-01-01' AND (end_date IS NULL OR day < end_date)),
costs AS (SELECT subscription_id, day, CASE WHEN billing_cycle = 'Yearly' AND n % 12 > 0 THEN 0 ELSE coalesce(price, 0) END AS cost FROM held LEFT JOIN plans USING (plan_id)),
sums AS (SELECT subscription_id, day, cost, sum(cost) OVER (PARTITION BY subscription_id ORDER BY day) AS so_far FROM costs),
paid AS (SELECT subscription_id, sum(amount) AS amount FROM (SELECT DISTINCT payment_id, subscription_id, amount FROM payments
    WHERE payment_status = 'Success' AND payment_date <= DATE '2026-01-01') GROUP BY subscription_id)
SELECT s.subscription_id, CAST(coalesce(sum(cost), 0) AS BIGINT) AS due_amount, CAST(coalesce(any_value(amount), 0) AS BIGINT) AS paid_amount,
  min(day) FILTER (WHERE so_far > coalesce(amount, 0)) AS unpaid_since
FROM subscriptions s LEFT JOIN sums USING (subscription_id) LEFT JOIN paid USING (subscription_id) GROUP BY s.subscription_id
