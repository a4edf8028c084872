SELECT f.product_id,
       count(*) AS fact_rows,
       count(*) - count(past.cost) AS uncosted_rows,
       round(sum(net_amount - quantity * past.cost::DECIMAL(38, 4)), 2)::DOUBLE AS historic_profit,
       round(sum(net_amount - quantity * today.cost::DECIMAL(38, 4)), 2)::DOUBLE AS current_profit
FROM fact_history f
ASOF LEFT JOIN (SELECT DISTINCT file_date FROM raw_products) s ON f.order_date >= s.file_date
LEFT JOIN {{ product_listings }} past ON past.product_id = f.product_id AND past.file_date = s.file_date
LEFT JOIN {{ dim_product_load }} today ON today.product_id = f.product_id
GROUP BY f.product_id
