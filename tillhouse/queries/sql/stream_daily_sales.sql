-- The daily sales mart rebuilt from all merged orders.
SELECT * FROM {{ daily_sales facts=orders_backfill }}
