SELECT count(*) AS churned_subscriptions FROM subscriptions WHERE subscription_status = 'Cancelled'
