WITH monthly AS (
  SELECT strftime(payment_date, '%Y-%m') AS revenue_month,
         CAST(coalesce(sum(amount) FILTER (payment_status = 'Success'), 0) AS BIGINT) AS gross_revenue,
         CAST(coalesce(sum(abs(amount)) FILTER (payment_status = 'Refunded'), 0) AS BIGINT) AS refunded_amount
  FROM payments WHERE payment_status IN ('Success', 'Refunded') GROUP BY 1)
SELECT *, gross_revenue - refunded_amount AS net_revenue FROM monthly ORDER BY 1
