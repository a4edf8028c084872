WITH rules AS (
    SELECT file_date,
           unnest(['NULL_CUSTOMER_ID', 'NULL_PRODUCT_ID', 'NULL_ORDER_DATE', 'INVALID_QUANTITY',
                   'INVALID_PRICE']) AS rule_code
    FROM (SELECT DISTINCT file_date FROM raw_orders)
)
SELECT file_date, rule_code,
       count(*) FILTER (contains(rejection_reason, rule_code)) AS failed_orders,
       count(*) FILTER (rejection_reason = rule_code) AS sole_reason_orders,
       failed_orders / nullif(count(order_id), 0) AS failure_rate
FROM rules LEFT JOIN {{ surviving_orders }} USING (file_date)
GROUP BY file_date, rule_code
