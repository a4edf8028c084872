SELECT *
FROM (
    SELECT * REPLACE (concat_ws(', ',
               nullif(rejection_reason, ''),
               CASE WHEN customer_id NOT IN (SELECT customer_id FROM {{ dim_customer_load }})
                         AND customer_id IS NOT NULL THEN 'UNKNOWN_CUSTOMER' END,
               CASE WHEN product_id NOT IN (SELECT product_id FROM {{ dim_product_load }})
                         AND product_id IS NOT NULL THEN 'UNKNOWN_PRODUCT' END) AS rejection_reason)
    FROM {{ surviving_orders }}
    WHERE file_date = {{ as_of }}
)
WHERE rejection_reason <> ''
