SELECT customer_id, name, age, city, signup_date,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_units,
       coalesce(round(sum(net_amount), 2), 0)::DOUBLE AS total_spend,
       -- DuckDB averages in doubles, so the mean is rounded with integers instead.
       coalesce(sign(sum(net_amount)) * (((abs(sum(net_amount)) * 10000)::HUGEINT + 50 * count(net_amount))
                // (100 * nullif(count(net_amount), 0))), 0) / 100 AS average_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM {{ dim_customer_load }} LEFT JOIN {{ facts }} USING (customer_id)
GROUP BY ALL
