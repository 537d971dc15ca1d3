SELECT strftime(payment_date, '%Y-%m') AS payment_month, count(*) AS total_payments
FROM payments WHERE payment_date >= (SELECT CAST(max(payment_date) - INTERVAL 6 MONTH AS DATE) FROM payments)
GROUP BY 1 ORDER BY 1
