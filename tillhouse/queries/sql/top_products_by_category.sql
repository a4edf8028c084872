SELECT product_id, category,
       row_number() OVER (PARTITION BY category ORDER BY net_sales DESC, product_id)::INTEGER AS sales_rank,
       product_name, net_sales, profit,
       net_sales / nullif(sum(net_sales::DECIMAL(28, 2)) OVER (PARTITION BY category), 0)::DOUBLE
           AS category_share
FROM {{ product_performance }}
WHERE net_sales IS NOT NULL
QUALIFY sales_rank <= 10
