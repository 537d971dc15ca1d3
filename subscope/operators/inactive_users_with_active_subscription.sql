SELECT u.user_id FROM users u WHERE u.status = 'Inactive'
AND EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.user_id AND s.subscription_status = 'Active')
