SELECT customer_id,
       (list_position(distances, list_min(distances)) - 1)::INTEGER AS prediction,
       list_min(distances) AS squared_distance
FROM (
    SELECT customer_id,
           [sum((z - center_0) ^ 2 ORDER BY ordinal), sum((z - center_1) ^ 2 ORDER BY ordinal),
            sum((z - center_2) ^ 2 ORDER BY ordinal)] AS distances
    FROM {{ scaled_values }}
    GROUP BY customer_id
)
