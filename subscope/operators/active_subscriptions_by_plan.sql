SELECT pl.plan_name, count(*) AS active_subscriptions
FROM subscriptions s JOIN plans pl ON pl.plan_id = s.plan_id
WHERE s.subscription_status = 'Active' GROUP BY pl.plan_name ORDER BY active_subscriptions DESC
