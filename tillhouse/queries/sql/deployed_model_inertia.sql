SELECT *, cluster_inertia / nullif(customers, 0) AS mean_squared_distance,
       sum(cluster_inertia) OVER () AS model_inertia
FROM (
    SELECT cluster_id, count(customer_id) AS customers, coalesce(sum(squared_distance), 0) AS cluster_inertia
    FROM (VALUES (0), (1), (2)) clusters(cluster_id)
    LEFT JOIN {{ customer_batch_scoring }} ON prediction = cluster_id
    GROUP BY cluster_id
)
