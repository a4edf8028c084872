SELECT order_id, customer_id, product_id, order_date, quantity, f.price, net_amount, city, age,
       product_name, category, subcategory, p.price AS list_price, cost,
       try_cast(net_amount - quantity * cost::DECIMAL(38, 4) AS DECIMAL(28, 4)) AS profit
FROM fact_history f
LEFT JOIN {{ dim_customer_load }} c USING (customer_id)
LEFT JOIN {{ dim_product_load }} p USING (product_id)
