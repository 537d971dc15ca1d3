SELECT count(*) AS negative_payments FROM payments WHERE amount < 0
