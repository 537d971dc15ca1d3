SELECT count(*) AS zero_amount_success_payments FROM payments WHERE payment_status = 'Success' AND amount = 0
