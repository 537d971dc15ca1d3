SELECT plan_name, cancellation_reason, cnt, rnk FROM (
  SELECT pl.plan_name, c.cancellation_reason, count(*) AS cnt,
         CAST(rank() OVER (PARTITION BY pl.plan_name ORDER BY count(*) DESC) AS BIGINT) AS rnk
  FROM cancellations c JOIN subscriptions s ON s.subscription_id = c.subscription_id
  JOIN plans pl ON pl.plan_id = s.plan_id
  GROUP BY pl.plan_name, c.cancellation_reason) WHERE rnk = 1
