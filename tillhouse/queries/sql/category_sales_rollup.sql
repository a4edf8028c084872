SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END
           AS rollup_level,
       category, subcategory,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS units_sold,
       round(sum(net_amount), 2)::DOUBLE AS net_sales,
       round(sum(row_profit), 2)::DOUBLE AS profit
FROM {{ product_facts }}
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
