SELECT order_date,
       CASE WHEN b.total_orders IS NULL THEN 'added'
            WHEN a.total_orders IS NULL THEN 'removed'
            ELSE 'restated' END AS change_type,
       b.total_orders AS orders_before, a.total_orders AS orders_after,
       b.total_units AS units_before, a.total_units AS units_after,
       b.net_sales AS net_before, a.net_sales AS net_after,
       (coalesce(a.net_sales, 0)::DECIMAL(28, 2) - coalesce(b.net_sales, 0)::DECIMAL(28, 2))::DOUBLE AS net_change
FROM {{ daily_sales }} b FULL JOIN {{ daily_sales facts=orders_backfill }} a USING (order_date)
WHERE b.total_orders IS DISTINCT FROM a.total_orders
   OR b.total_units IS DISTINCT FROM a.total_units
   OR b.net_sales IS DISTINCT FROM a.net_sales
