SELECT CAST(sum(amount) AS BIGINT) AS total_revenue FROM (SELECT * FROM payments WHERE payment_status = 'Success') p
