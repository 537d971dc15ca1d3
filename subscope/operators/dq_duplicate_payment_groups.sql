SELECT count(*) AS duplicate_payment_groups FROM (
  SELECT subscription_id, payment_date, amount FROM payments GROUP BY 1, 2, 3 HAVING count(*) > 1)
