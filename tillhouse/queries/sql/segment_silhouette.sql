WITH points AS (
    SELECT customer_id, prediction, feature, z
    FROM {{ customer_batch_scoring }} JOIN {{ scaled_values }} USING (customer_id)
), moments AS (
    SELECT prediction AS other, feature, count(*) AS n, sum(z) AS sum_z, sum(z * z) AS sum_squares
    FROM points GROUP BY ALL
), distances AS (
    SELECT customer_id, prediction, other, n, sum(n * z * z - 2 * z * sum_z + sum_squares) AS summed
    FROM points JOIN moments USING (feature)
    GROUP BY ALL
), widths AS (
    SELECT prediction,
           min(summed / nullif(n - 1, 0)) FILTER (other = prediction) AS a,
           min(summed / n) FILTER (other <> prediction) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS width
    FROM distances
    GROUP BY customer_id, prediction
)
SELECT prediction AS cluster_id, count(*) AS customers, avg(width) AS mean_silhouette,
       (SELECT avg(width) FROM widths) AS overall_silhouette
FROM widths
GROUP BY prediction
