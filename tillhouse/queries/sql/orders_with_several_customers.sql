SELECT order_id,
       count(*) AS customer_count,
       list(customer_id ORDER BY customer_id) AS customer_ids,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       sum(net_amount)::DECIMAL(28, 4) AS net_total
FROM {{ orders_backfill }}
GROUP BY order_id
HAVING count(DISTINCT customer_id) > 1
