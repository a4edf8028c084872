SELECT * EXCLUDE (file_date), file_date AS snapshot_date
FROM {{ product_listings }}
WHERE file_date = (SELECT max(file_date) FROM raw_products)
