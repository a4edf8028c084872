SELECT customer_id, age, total_orders, total_units, total_spend, average_order_value,
       (last_order_date - first_order_date)::INTEGER AS customer_lifetime_days,
       ({{ as_of }} - last_order_date)::INTEGER AS recency_days
FROM {{ customer_360 }}
