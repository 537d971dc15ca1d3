SELECT subscription_id, count(DISTINCT strftime(payment_date, '%Y-%m')) AS paid_months
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p GROUP BY subscription_id HAVING count(DISTINCT strftime(payment_date, '%Y-%m')) < 3
