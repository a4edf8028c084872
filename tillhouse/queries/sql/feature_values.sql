-- One row per customer and feature.
SELECT customer_id,
       unnest(['age', 'total_orders', 'total_units', 'total_spend', 'average_order_value',
               'customer_lifetime_days', 'recency_days']) AS feature,
       unnest([1, 2, 3, 4, 5, 6, 7]) AS ordinal,
       unnest([age, total_orders, total_units, total_spend, average_order_value,
               customer_lifetime_days, recency_days]) AS observed,
       unnest([coalesce(age, 0), total_orders, total_units, total_spend, average_order_value,
               coalesce(customer_lifetime_days, 0), coalesce(recency_days, 0)]) AS filled
FROM {{ customer_ml_features }}
