SELECT * EXCLUDE (file_date)
FROM {{ customer_listings }}
WHERE file_date = (SELECT max(file_date) FROM raw_customers WHERE file_date <= {{ as_of }})
