SELECT DISTINCT s.subscription_id FROM subscriptions s
JOIN cancellations c ON c.subscription_id = s.subscription_id
JOIN support_tickets t ON t.user_id = s.user_id
WHERE t.created_date < c.cancellation_date
