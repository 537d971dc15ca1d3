SELECT count(*) AS invalid_subscription_dates FROM subscriptions WHERE end_date < start_date
