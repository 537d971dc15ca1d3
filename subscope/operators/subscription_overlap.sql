WITH s AS (SELECT user_id, subscription_id, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date FROM subscriptions
  WHERE subscription_status = 'Active' AND (end_date IS NULL OR end_date >= start_date)),
on_start AS (SELECT a.user_id, a.start_date AS day, count(DISTINCT b.subscription_id) AS running
  FROM s a JOIN s b ON b.user_id = a.user_id AND b.start_date <= a.start_date AND b.end_date >= a.start_date GROUP BY ALL),
touching AS (SELECT a.user_id, count(*) AS n FROM s a WHERE EXISTS (SELECT 1 FROM s b
  WHERE b.user_id = a.user_id AND b.subscription_id <> a.subscription_id AND b.start_date <= a.end_date AND b.end_date >= a.start_date) GROUP BY 1)
SELECT user_id, any_value(n) AS overlapping_subs, max(running) AS peak_subs, min(day) FILTER (WHERE running > 1) AS first_overlap_date
FROM on_start JOIN touching USING (user_id) GROUP BY 1
