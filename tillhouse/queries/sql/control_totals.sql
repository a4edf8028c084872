-- The rows of each published table and the sum of one of its columns.
SELECT {{ as_of }} AS process_date, table_name, row_count, coalesce(total, 0)::DECIMAL(28, 4) AS control_total
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, sum(age)::DECIMAL(28, 4) AS total
    FROM {{ dim_customer_load }}
    UNION ALL SELECT 'dim_product', count(*), sum(cost)::DECIMAL(28, 4)
    FROM {{ dim_product_load }}
    UNION ALL SELECT 'fact_orders', count(*), sum(net_amount)::DECIMAL(28, 4)
    FROM {{ facts }}
    UNION ALL SELECT 'daily_sales', count(*), sum(net_sales::DECIMAL(26, 2))::DECIMAL(28, 4)
    FROM {{ daily_sales }}
    UNION ALL SELECT 'product_performance', count(*), sum(profit::DECIMAL(26, 2))::DECIMAL(28, 4)
    FROM {{ product_performance }}
    UNION ALL SELECT 'customer_360', count(*), sum(total_spend::DECIMAL(26, 2))::DECIMAL(28, 4)
    FROM {{ customer_360 }}
    UNION ALL SELECT 'customer_segments', count(*), sum(cluster_id)::DECIMAL(28, 4)
    FROM {{ customer_segments }}
)
