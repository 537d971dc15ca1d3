SELECT payment_id, subscription_id, payment_date, amount, payment_status, payment_method,
       CASE WHEN row_number() OVER (
              PARTITION BY payment_id
              ORDER BY subscription_id NULLS FIRST, payment_date NULLS FIRST, amount NULLS FIRST,
                       payment_status NULLS FIRST, payment_method NULLS FIRST) = 1
            THEN NULL ELSE 'duplicate_key' END AS reject_reason
FROM payments
