SELECT *,
       sum(staged_orders) OVER (PARTITION BY file_date ORDER BY lag_days)
           / sum(staged_orders) OVER (PARTITION BY file_date) AS cumulative_share
FROM (
    SELECT file_date, (file_date - order_date)::INTEGER AS lag_days,
           count(*) AS staged_orders, sum(net_amount)::DECIMAL(28, 4) AS net_total
    FROM {{ orders_staging_load }}
    GROUP BY ALL
)
