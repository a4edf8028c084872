SELECT order_date,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_units,
       round(sum(gross_amount), 2)::DOUBLE AS gross_sales,
       round(sum(discount), 2)::DOUBLE AS total_discount,
       round(sum(net_amount), 2)::DOUBLE AS net_sales
FROM {{ facts }}
GROUP BY order_date
ORDER BY order_date
