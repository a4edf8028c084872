SELECT order_id, customer_id, product_id, order_date, net_amount,
       concat_ws(', ',
                 CASE WHEN quantity IS NULL THEN 'NULL_QUANTITY' END,
                 CASE WHEN price IS NULL THEN 'NULL_PRICE' END,
                 CASE WHEN discount IS NULL THEN 'NULL_DISCOUNT' END,
                 CASE WHEN net_amount < 0 THEN 'NEGATIVE_NET' END,
                 CASE WHEN order_date > etl_loaded_at::DATE THEN 'FUTURE_DATE' END,
                 CASE WHEN NOT customer_known THEN 'UNKNOWN_CUSTOMER' END,
                 CASE WHEN NOT product_known THEN 'UNKNOWN_PRODUCT' END) AS findings
FROM {{ looked_up_facts }}
WHERE findings <> ''
