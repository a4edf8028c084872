-- The facts once the files of 1 and 8 March, as far as they are due, have been merged.
SELECT * EXCLUDE (file_date)
FROM {{ order_versions }}
WHERE file_date IS NULL OR (file_date IN (DATE '2026-03-01', DATE '2026-03-08') AND file_date <= {{ as_of }})
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id ORDER BY file_date DESC NULLS LAST) = 1
