SELECT file_date, order_id, quantity, price, customer_id, product_id, order_date, rejection_reason
FROM {{ orders_quarantine }}
QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY order_id) <= 20
