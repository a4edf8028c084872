WITH snapshots AS (
    SELECT 'customers' AS feed, file_date, count(*) AS raw_rows, count(DISTINCT customer_id) AS ids
    FROM raw_customers GROUP BY file_date
    UNION ALL
    SELECT 'products', file_date, count(*), count(DISTINCT product_id) FROM raw_products GROUP BY file_date
), loads AS (
    SELECT file_date AS process_date, unnest(['customers', 'products']) AS feed
    FROM (SELECT DISTINCT file_date FROM raw_orders)
)
SELECT process_date, l.feed, file_date AS snapshot_date, (process_date - file_date)::INTEGER AS age_days,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(ids, 0) AS dimension_rows
FROM loads l ASOF LEFT JOIN snapshots s ON l.feed = s.feed AND l.process_date >= s.file_date
