SELECT u.user_id, u.signup_date, u.country, u.acquisition_channel, s.subscription_id,
       s.subscription_status, pl.plan_name, pl.price
FROM subscriptions s JOIN users u ON u.user_id = s.user_id JOIN plans pl ON pl.plan_id = s.plan_id
