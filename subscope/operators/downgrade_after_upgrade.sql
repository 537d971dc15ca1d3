SELECT DISTINCT u.subscription_id FROM plan_changes u
JOIN plan_changes d ON d.subscription_id = u.subscription_id
WHERE u.change_type = 'Upgrade' AND d.change_type = 'Downgrade' AND d.change_date > u.change_date
