SELECT payment_id, subscription_id, payment_date, amount FROM payments WHERE payment_status = 'Success'
