-- The product mart as usual, with the senders' files in place of the archived feeds and no earlier facts.
WITH raw_orders AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(customer_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS customer_id
    )
    FROM {{ orders_csv_intake }}
), raw_products AS (
    SELECT file_date,
           '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$' AS number,
           fields[list_position(header, 'product_id')] AS product_id,
           fields[list_position(header, 'product_name')] AS product_name,
           fields[list_position(header, 'category')] AS category,
           fields[list_position(header, 'subcategory')] AS subcategory,
           try_cast(regexp_extract(fields[list_position(header, 'price')], number, 1) AS DECIMAL(18, 4)) AS price,
           try_cast(regexp_extract(fields[list_position(header, 'cost')], number, 1) AS DECIMAL(18, 4)) AS cost
    FROM {{ sent_lines }}
    WHERE feed = 'products' AND NOT is_header
), fact_history AS (
    SELECT '' AS order_id, NULL AS etl_loaded_at WHERE false
)
SELECT * FROM {{ product_performance facts=orders_backfill as_of=2026-03-15 }}
