SELECT strftime(payment_date, '%Y-%m') AS revenue_month, CAST(sum(amount) AS BIGINT) AS monthly_revenue
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p GROUP BY 1 ORDER BY 1
