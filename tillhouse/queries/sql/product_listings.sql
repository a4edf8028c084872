SELECT file_date, product_id, product_name, category, subcategory, price, cost
FROM (
    SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category,
                      nullif(subcategory, '') AS subcategory)
    FROM raw_products
)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_date, product_id
    ORDER BY product_name NULLS LAST, category NULLS LAST, subcategory NULLS LAST,
             price NULLS LAST, cost NULLS LAST
) = 1
