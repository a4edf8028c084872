SELECT file_date, order_id, customer_id, product_id, order_date, quantity, price, discount,
       gross_amount, net_amount, payment_method
FROM {{ checked_lines }}
