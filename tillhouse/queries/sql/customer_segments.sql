SELECT customer_id, prediction AS cluster_id,
       ['Regular Customers', 'High-Value Customers', 'Emerging Customers'][prediction + 1] AS customer_segment,
       total_orders, total_spend, average_order_value, customer_lifetime_days, recency_days
FROM {{ customer_batch_scoring }} JOIN {{ customer_ml_features }} USING (customer_id)
