WITH months AS (
    SELECT unnest(generate_series(DATE '2025-04-01', {{ as_of }}, INTERVAL 1 MONTH))::DATE AS as_of_date
), states AS (
    SELECT as_of_date, customer_id, coalesce(age, 0) AS years,
           count(DISTINCT order_id) AS total_orders,
           coalesce(sum(quantity), 0)::BIGINT AS total_units,
           coalesce(round(sum(net_amount), 2), 0)::DOUBLE AS total_spend,
           coalesce(sign(sum(net_amount)) * (((abs(sum(net_amount)) * 10000)::HUGEINT + 50 * count(net_amount))
                    // (100 * nullif(count(net_amount), 0))), 0) / 100 AS average_order_value,
           max(order_date) - min(order_date) AS lifetime_days,
           (as_of_date - max(order_date))::INTEGER AS recency_days
    FROM {{ dim_customer_load }} JOIN fact_history USING (customer_id) JOIN months ON order_date < as_of_date
    GROUP BY as_of_date, customer_id, age
), long_form AS (
    SELECT *,
           unnest(['age', 'total_orders', 'total_units', 'total_spend', 'average_order_value',
                   'customer_lifetime_days', 'recency_days']) AS feature,
           unnest([years, total_orders, total_units, total_spend, average_order_value,
                   lifetime_days, recency_days]) AS filled
    FROM states
), scored AS (
    SELECT as_of_date, customer_id, total_orders, total_spend, recency_days,
           [sum((z - center_0) ^ 2), sum((z - center_1) ^ 2), sum((z - center_2) ^ 2)] AS distances
    FROM (SELECT *, (filled - feature_mean) / feature_scale AS z FROM long_form JOIN segment_model USING (feature))
    GROUP BY ALL
)
SELECT as_of_date, customer_id,
       (list_position(distances, list_min(distances)) - 1)::INTEGER AS cluster_id,
       ['Regular Customers', 'High-Value Customers', 'Emerging Customers'][cluster_id + 1] AS customer_segment,
       total_orders, total_spend, recency_days
FROM scored
