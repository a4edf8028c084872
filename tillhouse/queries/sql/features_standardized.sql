WITH scaled AS (
    SELECT customer_id, ordinal,
           CASE WHEN min(filled) OVER everyone = max(filled) OVER everyone THEN 0
                ELSE (filled - avg(filled) OVER everyone) / stddev_pop(filled) OVER everyone END AS z
    FROM {{ feature_values }}
    WINDOW everyone AS (PARTITION BY feature)
)
SELECT customer_id, z[1] AS z_age, z[2] AS z_total_orders, z[3] AS z_total_units, z[4] AS z_total_spend,
       z[5] AS z_average_order_value, z[6] AS z_customer_lifetime_days, z[7] AS z_recency_days
FROM (SELECT customer_id, list(z ORDER BY ordinal) AS z FROM scaled GROUP BY customer_id)
