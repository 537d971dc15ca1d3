SELECT strftime(cancellation_date, '%Y-%m') AS month, count(*) AS churned_subscriptions FROM cancellations GROUP BY 1 ORDER BY 1
