SELECT s.* EXCLUDE (file_date), b.source_date AS overwritten_date, b.net_amount AS overwritten_net_amount
FROM {{ orders_staging_load }} s
JOIN {{ orders_backfill }} b ON s.order_id = b.order_id AND s.customer_id = b.customer_id
WHERE s.file_date = {{ as_of }} AND b.source_date > {{ as_of }}
