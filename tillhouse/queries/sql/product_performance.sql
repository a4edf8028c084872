SELECT product_id, product_name, category, subcategory,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS units_sold,
       round(sum(gross_amount), 2)::DOUBLE AS gross_sales,
       round(sum(discount), 2)::DOUBLE AS discounts,
       round(sum(net_amount), 2)::DOUBLE AS net_sales,
       round(sum(row_profit), 2)::DOUBLE AS profit
FROM {{ product_facts }}
GROUP BY ALL
