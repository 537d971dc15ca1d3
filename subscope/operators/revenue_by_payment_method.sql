SELECT payment_method, count(*) AS payments, CAST(sum(amount) AS BIGINT) AS revenue
FROM payments WHERE payment_status = 'Success'
GROUP BY payment_method ORDER BY revenue DESC
