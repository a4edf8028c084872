SELECT file_date, customer_id, name, age, city, signup_date
FROM (SELECT * REPLACE (nullif(name, '') AS name, nullif(city, '') AS city) FROM raw_customers)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_date, customer_id
    ORDER BY name NULLS LAST, age NULLS LAST, city NULLS LAST, signup_date NULLS LAST
) = 1
