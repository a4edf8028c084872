-- Every order line with its rank among its copies, its typed values and the rules that it breaks.
WITH lines AS (
    SELECT file_date, order_id, customer_id, product_id,
           nullif(order_date, '') AS date_text, nullif(quantity, '') AS quantity_text,
           nullif(price, '') AS price_text, nullif(discount, '') AS discount_text,
           nullif(payment_method, '') AS payment_method
    FROM raw_orders
), extracted AS (
    SELECT *,
           '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$' AS number,
           regexp_extract(quantity_text, number, 1) AS quantity_number,
           regexp_extract(price_text, number, 1) AS price_number,
           regexp_extract(coalesce(discount_text, '0'), number, 1) AS discount_number,
           regexp_extract(date_text,
                          '(?s)^[[:space:]]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?[[:space:]]*$',
                          ['y', 'm', 'd']) AS ymd,
           row_number() OVER (
               PARTITION BY file_date, order_id
               ORDER BY customer_id NULLS LAST, product_id NULLS LAST, date_text NULLS LAST,
                        quantity_text NULLS LAST, price_text NULLS LAST, discount_text NULLS LAST,
                        payment_method NULLS LAST
           )::INTEGER AS duplicate_rank
    FROM lines
), typed AS (
    SELECT *,
           try_cast(nullif(ymd.y, '0000') || '-' || coalesce(nullif(ymd.m, ''), '1')
                    || '-' || coalesce(nullif(ymd.d, ''), '1') AS DATE) AS order_date,
           try_cast(trunc(try_cast(quantity_number AS DECIMAL(38, 24))) AS INTEGER) AS quantity,
           try_cast(round(try_cast(price_number AS DECIMAL(38, 20)), 4)::VARCHAR AS DECIMAL(18, 4)) AS price,
           try_cast(round(try_cast(discount_number AS DECIMAL(38, 20)), 4)::VARCHAR AS DECIMAL(18, 4)) AS discount,
           try_cast(quantity * price::DECIMAL(38, 4) AS DECIMAL(18, 4)) AS gross_amount,
           try_cast(gross_amount::DECIMAL(38, 4) - discount AS DECIMAL(18, 4)) AS net_amount
    FROM extracted
)
SELECT *,
       concat_ws(', ',
                 CASE WHEN order_id IS NULL THEN 'NULL_ORDER_ID' END,
                 CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID' END,
                 CASE WHEN product_id IS NULL THEN 'NULL_PRODUCT_ID' END,
                 CASE WHEN order_date IS NULL THEN 'NULL_ORDER_DATE' END,
                 CASE WHEN quantity <= 0 THEN 'INVALID_QUANTITY' END,
                 CASE WHEN price <= 0 THEN 'INVALID_PRICE' END,
                 CASE WHEN duplicate_rank > 1 THEN 'DUPLICATE_ORDER_ID' END) AS rejection_reason
FROM typed
