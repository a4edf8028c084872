WITH snapshots AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS ordinal,
           lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM raw_products)
), runs AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY product_id, price, cost ORDER BY file_date) AS run
    FROM {{ product_listings }} JOIN snapshots USING (file_date)
)
SELECT product_id, min(file_date) AS valid_from, last(next_date ORDER BY file_date) AS valid_to, price, cost
FROM runs
GROUP BY product_id, price, cost, run
