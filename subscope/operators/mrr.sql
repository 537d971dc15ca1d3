SELECT strftime(payment_date, '%Y-%m') AS month, CAST(sum(amount) AS BIGINT) AS mrr
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p GROUP BY 1 ORDER BY 1
