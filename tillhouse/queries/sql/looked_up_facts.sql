SELECT *,
       customer_id IN (SELECT customer_id FROM {{ dim_customer_load }}) AS customer_known,
       product_id IN (SELECT product_id FROM {{ dim_product_load }}) AS product_known
FROM fact_history
