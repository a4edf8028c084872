WITH sums AS (
    SELECT prediction, ordinal, count(*) AS customers,
           sum(round(observed * 100)::HUGEINT) AS hundredths, nullif(count(observed), 0) AS n
    FROM {{ feature_values }} JOIN {{ customer_batch_scoring }} USING (customer_id)
    GROUP BY ALL
), rounded AS (
    SELECT *, abs(hundredths) // n AS whole, 2 * (abs(hundredths) % n) AS twice_rest,
           sign(hundredths) * (whole + (twice_rest > n OR twice_rest = n AND whole % 2 = 1)::INTEGER) / 100 AS mean
    FROM sums
)
SELECT prediction AS cluster_id, customers, m[1] AS mean_age, m[2] AS mean_total_orders,
       m[3] AS mean_total_units, m[4] AS mean_total_spend, m[5] AS mean_average_order_value,
       m[6] AS mean_customer_lifetime_days, m[7] AS mean_recency_days
FROM (SELECT prediction, customers, list(mean ORDER BY ordinal) AS m FROM rounded GROUP BY ALL)
ORDER BY cluster_id
