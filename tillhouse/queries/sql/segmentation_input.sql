SELECT customer_id, list(filled ORDER BY ordinal) AS features FROM {{ feature_values }} GROUP BY customer_id
