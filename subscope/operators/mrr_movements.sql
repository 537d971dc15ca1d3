WITH months AS (SELECT CAST(m AS DATE) AS m, last_day(CAST(m AS DATE)) AS day
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(start_date) FROM subscriptions)), DATE '2025-12-01', INTERVAL 1 MONTH)) AS m)),
running AS (SELECT m, s.subscription_id, coalesce((SELECT arg_max(c.new_plan_id, (c.change_date, c.change_id)) FROM plan_changes c
    WHERE c.subscription_id = s.subscription_id AND c.change_date <= months.day), s.plan_id) AS plan_id
  FROM months JOIN subscriptions s ON s.start_date <= months.day AND coalesce(s.end_date, DATE '9999-12-31') >= greatest(months.day, s.start_date)),
rated AS (SELECT m, subscription_id, CAST(coalesce(CASE WHEN billing_cycle = 'Yearly' THEN round(CAST(price AS DECIMAL(18,4)) / 12, 2) ELSE price END, 0) AS DECIMAL(18,2)) AS rate
  FROM running LEFT JOIN plans USING (plan_id)),
pairs AS (SELECT coalesce(a.m, CAST(b.m + INTERVAL 1 MONTH AS DATE)) AS m, a.rate AS now, b.rate AS was
  FROM rated a FULL JOIN rated b ON a.subscription_id = b.subscription_id AND a.m = b.m + INTERVAL 1 MONTH)
SELECT strftime(months.m, '%Y-%m') AS month, CAST(coalesce(sum(now) FILTER (WHERE was IS NULL), 0) AS DECIMAL(18,2)) AS new_mrr,
  CAST(coalesce(sum(now - was) FILTER (WHERE now > was), 0) AS DECIMAL(18,2)) AS expansion_mrr, CAST(coalesce(sum(was - now) FILTER (WHERE now < was), 0) AS DECIMAL(18,2)) AS contraction_mrr,
  CAST(coalesce(sum(was) FILTER (WHERE now IS NULL), 0) AS DECIMAL(18,2)) AS churned_mrr, CAST(coalesce(sum(now), 0) AS DECIMAL(18,2)) AS closing_mrr
FROM months LEFT JOIN pairs USING (m) GROUP BY months.m
