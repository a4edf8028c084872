SELECT file_date, order_id, customer_id, product_id, order_date, quantity, price, discount,
       gross_amount, net_amount, payment_method, rejection_reason
FROM {{ checked_lines }}
WHERE order_id IS NOT NULL AND duplicate_rank = 1
