WITH m AS (
  SELECT strftime(payment_date, '%Y-%m') AS month, CAST(sum(amount) AS BIGINT) AS mrr FROM (SELECT * FROM payments WHERE payment_status = 'Success') p GROUP BY 1
), l AS (SELECT month, mrr, lag(mrr) OVER (ORDER BY month) AS prev FROM m)
SELECT month, mrr, mrr - prev AS mom_change, CASE WHEN (prev) IS NULL OR (prev) = 0 THEN NULL ELSE CAST((sign(100 * (mrr - prev)) * sign(prev) * ((200 * abs(100 * (mrr - prev)) + abs(prev)) // (2 * abs(prev)))) * 0.01 AS DECIMAL(10,2)) END AS mom_growth_pct
FROM l ORDER BY month
