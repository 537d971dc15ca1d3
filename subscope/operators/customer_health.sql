SELECT u.user_id,
  (SELECT count(*) FROM subscriptions s WHERE s.user_id = u.user_id AND subscription_status = 'Active') AS active_subscriptions,
  (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) FROM payments JOIN subscriptions s USING (subscription_id)
    WHERE s.user_id = u.user_id AND payment_status = 'Success' AND payment_date > DATE '2025-10-03' AND payment_date <= DATE '2026-01-01') AS revenue_90d,
  (SELECT count(*) FROM payments JOIN subscriptions s USING (subscription_id)
    WHERE s.user_id = u.user_id AND payment_status = 'Failed' AND payment_date > DATE '2025-10-03' AND payment_date <= DATE '2026-01-01') AS failed_90d,
  (SELECT count(*) FROM usage_logs l WHERE l.user_id = u.user_id AND activity_date > DATE '2025-12-02' AND activity_date <= DATE '2026-01-01') AS sessions_30d,
  (SELECT count(*) FROM usage_logs l WHERE l.user_id = u.user_id AND activity_date > DATE '2025-11-02' AND activity_date <= DATE '2025-12-02') AS sessions_prior_30d,
  (SELECT max(activity_date) FROM usage_logs l WHERE l.user_id = u.user_id AND activity_date <= DATE '2026-01-01') AS last_activity_date,
  (SELECT count(*) FROM support_tickets k WHERE k.user_id = u.user_id AND created_date <= DATE '2026-01-01'
    AND (resolved_date IS NULL OR resolved_date > DATE '2026-01-01')) AS open_tickets
FROM users u
