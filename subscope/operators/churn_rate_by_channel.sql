SELECT acquisition_channel, subscriptions, cancelled,
       CASE WHEN subscriptions = 0 THEN NULL
            ELSE CAST((200 * 100 * cancelled + subscriptions) // (2 * subscriptions) * 0.01 AS DECIMAL(5,2)) END
         AS churn_rate_percentage
FROM (
  SELECT u.acquisition_channel, count(*) AS subscriptions,
         count(*) FILTER (WHERE s.subscription_status = 'Cancelled') AS cancelled
  FROM subscriptions s JOIN users u ON u.user_id = s.user_id
  GROUP BY u.acquisition_channel)
