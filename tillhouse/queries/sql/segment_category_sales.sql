WITH members AS (
    SELECT customer_id, customer_segment, count(*) OVER (PARTITION BY customer_segment) AS segment_size
    FROM {{ customer_segments }}
)
SELECT customer_segment, category,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT order_id) AS total_orders,
       round(sum(discount), 2)::DOUBLE AS discounts,
       round(sum(net_amount), 2)::DOUBLE AS net_sales,
       round(sum(row_profit), 2)::DOUBLE AS profit,
       buyers / segment_size AS buyer_share
FROM {{ product_facts }} JOIN members USING (customer_id)
GROUP BY customer_segment, category, segment_size
