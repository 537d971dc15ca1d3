SELECT strftime(f.payment_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS failed_payments, CAST(count(*) FILTER (WHERE f.made_good) AS BIGINT) AS recovered_payments,
  CAST(coalesce(sum(f.amount) FILTER (WHERE NOT f.made_good), 0) AS BIGINT) AS unrecovered_amount
FROM (SELECT p.*, EXISTS (SELECT 1 FROM payments s WHERE s.payment_status = 'Success' AND s.subscription_id = p.subscription_id
      AND s.payment_date BETWEEN p.payment_date AND p.payment_date + 14) AS made_good
  FROM payments p WHERE p.payment_status = 'Failed') f
GROUP BY 1
