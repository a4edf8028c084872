-- The load time is left out, because it differs from run to run.
WITH source AS (
    SELECT * EXCLUDE (file_date) FROM {{ orders_staging_load }} WHERE file_date = {{ as_of }}
)
SELECT s.*, CASE WHEN f.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM source s LEFT JOIN fact_history f ON s.order_id = f.order_id AND s.customer_id = f.customer_id
UNION ALL BY NAME
SELECT * EXCLUDE (etl_loaded_at), 'kept' AS merge_action
FROM fact_history ANTI JOIN source USING (order_id, customer_id)
