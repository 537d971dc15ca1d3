SELECT payment_id, subscription_id, payment_date, amount, payment_status, payment_method,
       CAST(date_trunc('month', payment_date) AS DATE) AS payment_month
FROM payments
