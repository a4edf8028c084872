WITH compared AS (
    SELECT *,
           lag(order_date) OVER versions AS previous_order_date,
           lag(net_amount) OVER versions AS previous_net_amount,
           row_number() OVER versions = 1 AS is_first,
           concat_ws(', ',
               CASE WHEN product_id IS DISTINCT FROM lag(product_id) OVER versions THEN 'product_id' END,
               CASE WHEN order_date IS DISTINCT FROM lag(order_date) OVER versions THEN 'order_date' END,
               CASE WHEN quantity IS DISTINCT FROM lag(quantity) OVER versions THEN 'quantity' END,
               CASE WHEN price IS DISTINCT FROM lag(price) OVER versions THEN 'price' END,
               CASE WHEN discount IS DISTINCT FROM lag(discount) OVER versions THEN 'discount' END,
               CASE WHEN payment_method IS DISTINCT FROM lag(payment_method) OVER versions
                    THEN 'payment_method' END) AS changed
    FROM {{ order_versions }}
    WINDOW versions AS (PARTITION BY order_id, customer_id ORDER BY file_date NULLS FIRST)
)
SELECT file_date, order_id, customer_id,
       CASE WHEN is_first THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS change_type,
       CASE WHEN is_first THEN '' ELSE changed END AS changed_columns,
       order_date, net_amount, previous_order_date, previous_net_amount
FROM compared
WHERE file_date IS NOT NULL
