SELECT customer_id, prediction AS cluster_id,
       row_number() OVER (PARTITION BY prediction ORDER BY squared_distance DESC, customer_id)::INTEGER
           AS outlier_rank,
       squared_distance,
       first(feature ORDER BY (z - [center_0, center_1, center_2][prediction + 1]) ^ 2 DESC, ordinal)
           AS top_feature
FROM {{ customer_batch_scoring }} JOIN {{ scaled_values }} USING (customer_id)
GROUP BY customer_id, prediction, squared_distance
QUALIFY outlier_rank <= 20
