SELECT * EXCLUDE (file_date)
FROM {{ product_listings }}
WHERE file_date = (SELECT max(file_date) FROM raw_products WHERE file_date <= {{ as_of }})
