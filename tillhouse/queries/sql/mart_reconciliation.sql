SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS fact_rows,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 4) AS net_total,
       coalesce(sum(net_amount) FILTER (product_known), 0)::DECIMAL(28, 4) AS product_mart_net,
       count(*) FILTER (NOT product_known) AS unknown_product_rows,
       coalesce(sum(net_amount) FILTER (NOT product_known), 0)::DECIMAL(28, 4) AS unknown_product_net,
       coalesce(sum(net_amount) FILTER (customer_known), 0)::DECIMAL(28, 4) AS customer_mart_net,
       count(*) FILTER (NOT customer_known) AS unknown_customer_rows,
       coalesce(sum(net_amount) FILTER (NOT customer_known), 0)::DECIMAL(28, 4) AS unknown_customer_net
FROM {{ looked_up_facts }}
GROUP BY order_month
