SELECT file_date, order_id, duplicate_rank, customer_id, product_id, order_date, quantity, price, discount,
       payment_method, rejection_reason
FROM {{ checked_lines }}
