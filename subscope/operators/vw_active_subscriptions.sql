SELECT subscription_id, user_id, plan_id, start_date, auto_renew FROM subscriptions
WHERE subscription_status = 'Active'
