SELECT file_date,
       fields[list_position(header, 'order_id')] AS order_id,
       fields[list_position(header, 'customer_id')] AS customer_id,
       fields[list_position(header, 'product_id')] AS product_id,
       fields[list_position(header, 'order_date')] AS order_date,
       fields[list_position(header, 'quantity')] AS quantity,
       fields[list_position(header, 'price')] AS price,
       fields[list_position(header, 'discount')] AS discount,
       fields[list_position(header, 'payment_method')] AS payment_method
FROM {{ sent_lines }}
WHERE feed = 'orders' AND file_date IS NOT NULL AND NOT is_header
  AND list_has_all(header, ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'price', 'discount',
                            'payment_method'])
