WITH orders_with_snapshots AS (
    SELECT *,
           (SELECT max(file_date) FROM raw_customers c WHERE c.file_date <= o.file_date) AS customers_of,
           (SELECT max(file_date) FROM raw_products p WHERE p.file_date <= o.file_date) AS products_of
    FROM {{ orders_staging_load }} o
), looked_up AS (
    SELECT file_date, order_id, customer_id, product_id,
           EXISTS (FROM raw_customers c
                   WHERE c.customer_id = o.customer_id AND c.file_date = customers_of) AS customer_known,
           EXISTS (FROM raw_products p
                   WHERE p.product_id = o.product_id AND p.file_date = products_of) AS product_known,
           (SELECT min(c.file_date) FROM raw_customers c
            WHERE c.customer_id = o.customer_id AND c.file_date > o.file_date) AS next_listing
    FROM orders_with_snapshots o
)
SELECT * EXCLUDE (next_listing), CASE WHEN NOT customer_known THEN next_listing END AS customer_listed_on
FROM looked_up
