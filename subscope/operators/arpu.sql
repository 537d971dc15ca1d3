SELECT CASE WHEN (users) IS NULL OR (users) = 0 THEN NULL ELSE CAST((sign(rev) * sign(users) * ((200 * abs(rev) + abs(users)) // (2 * abs(users)))) * 0.01 AS DECIMAL(10,2)) END AS arpu FROM (
  SELECT CAST(sum(p.amount) AS BIGINT) AS rev, count(DISTINCT s.user_id) AS users
  FROM (SELECT * FROM payments WHERE payment_status = 'Success') p JOIN subscriptions s ON s.subscription_id = p.subscription_id)
