WITH seen AS (SELECT plan_id, date_diff('day', start_date, least(coalesce(end_date, DATE '2026-01-01'), DATE '2026-01-01')) AS days,
    coalesce(subscription_status = 'Cancelled' AND end_date <= DATE '2026-01-01', false) AS churns
  FROM subscriptions WHERE start_date <= DATE '2026-01-01' AND (end_date IS NULL OR end_date >= start_date)),
leaving AS (SELECT plan_id, days, count(*) AS churned FROM seen WHERE churns GROUP BY ALL),
risk AS (SELECT l.plan_id, l.days, l.churned, count(*) AS at_risk FROM leaving l JOIN seen s ON s.plan_id IS NOT DISTINCT FROM l.plan_id AND s.days >= l.days GROUP BY ALL)
SELECT plan_id, days, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS survival FROM risk
