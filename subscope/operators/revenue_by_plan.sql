SELECT pl.plan_name, CAST(sum(p.amount) AS BIGINT) AS revenue
FROM (SELECT * FROM payments WHERE payment_status = 'Success') p
JOIN subscriptions s ON s.subscription_id = p.subscription_id
JOIN plans pl ON pl.plan_id = s.plan_id
GROUP BY pl.plan_name
ORDER BY revenue DESC
