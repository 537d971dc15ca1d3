SELECT user_id, count(*) AS active_subs FROM subscriptions
WHERE subscription_status = 'Active' GROUP BY user_id HAVING count(*) > 1
