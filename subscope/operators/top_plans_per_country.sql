SELECT country, plan_name, subs_count, rnk FROM (
  SELECT u.country, pl.plan_name, count(*) AS subs_count,
         CAST(rank() OVER (PARTITION BY u.country ORDER BY count(*) DESC) AS BIGINT) AS rnk
  FROM subscriptions s JOIN users u ON u.user_id = s.user_id JOIN plans pl ON pl.plan_id = s.plan_id
  GROUP BY u.country, pl.plan_name) WHERE rnk <= 3
