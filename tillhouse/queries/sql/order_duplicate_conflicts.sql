SELECT file_date, order_id,
       count(*) AS copies,
       count(DISTINCT raw_values) AS versions,
       count(DISTINCT raw_values) FILTER (rejection_reason IN ('', 'DUPLICATE_ORDER_ID')) AS valid_versions,
       bool_or(rejection_reason = '') AS survivor_valid
FROM (
    SELECT *, (customer_id, product_id, date_text, quantity_text, price_text, discount_text,
               payment_method) AS raw_values
    FROM {{ checked_lines }}
)
WHERE order_id IS NOT NULL
GROUP BY file_date, order_id
HAVING count(*) > 1
