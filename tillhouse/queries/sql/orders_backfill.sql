SELECT * EXCLUDE (file_date), file_date AS source_date
FROM {{ order_versions }}
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id ORDER BY file_date DESC NULLS LAST) = 1
