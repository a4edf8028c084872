WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM fact_history
), series AS (
    SELECT order_date, coalesce(total_orders, 0) AS total_orders, coalesce(net_sales, 0)::DECIMAL(28, 2) AS net
    FROM calendar LEFT JOIN {{ daily_sales }} USING (order_date)
)
SELECT order_date, total_orders,
       net::DOUBLE AS net_sales,
       sum(net) OVER (ORDER BY order_date ROWS 6 PRECEDING)::DOUBLE AS net_7d,
       lag(net, 7) OVER (ORDER BY order_date)::DOUBLE AS net_week_before,
       sum(net) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date)::DOUBLE
           AS net_month_to_date
FROM series
