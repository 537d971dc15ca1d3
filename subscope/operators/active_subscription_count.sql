SELECT count(*) AS active_subscriptions FROM subscriptions WHERE subscription_status = 'Active'
